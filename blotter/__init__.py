"""Incident-record analytics on Spark: batch reports over CSV exports, keyed
message feeds, and streaming running totals, all as DataFrame plans."""
