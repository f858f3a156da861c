"""Operators for preparing language-model training data.

Each module holds one operator as functions of DataFrames, and a query that
applies it to a folder of Parquet tables. Python parts run inside tasks on
Arrow batches; everything that combines documents is a Spark join or aggregate.
"""
