"""Changelog operators and the logging sink."""
