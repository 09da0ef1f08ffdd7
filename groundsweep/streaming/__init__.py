"""Structured Streaming: stream sources, the micro-batch triage job and counters."""
