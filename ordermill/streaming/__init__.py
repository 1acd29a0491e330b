"""Structured Streaming jobs: incremental order and workbook landing, a continuously maintained master."""
