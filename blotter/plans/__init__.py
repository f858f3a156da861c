"""The queries and batch jobs, each with a DuckDB statement of its result."""
