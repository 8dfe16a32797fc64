"""Structured Streaming jobs: classification, loads, running totals and windows."""
