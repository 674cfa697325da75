"""Structured Streaming jobs: feedback ingestion, daily dismissals, incremental audit."""
