"""Structured Streaming jobs: per-topic running totals and their snapshots."""
