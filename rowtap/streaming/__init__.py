"""Structured Streaming jobs: feed loggers, keyed changelogs with state, stream counters."""
