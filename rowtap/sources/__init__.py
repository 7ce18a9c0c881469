"""Readers for the tables the logging jobs consume, with their declared schemas."""
