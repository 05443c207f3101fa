"""Structured Streaming jobs for ballots and selections arriving live."""
