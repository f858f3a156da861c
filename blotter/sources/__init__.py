"""Inputs: export lines (Parquet tables or CSV text) and keyed message logs."""
