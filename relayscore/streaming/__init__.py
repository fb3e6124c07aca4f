"""Structured Streaming sinks, write-back and restartable bounded runs."""
