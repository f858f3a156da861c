"""Reusable DataFrame steps: record parsing, keyed counts, ordering, staging."""
