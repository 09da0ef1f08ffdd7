"""Table-level steps: flatten, triage, summaries, quality checks, history and markers."""
