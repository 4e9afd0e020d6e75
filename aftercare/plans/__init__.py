"""Batch jobs, with one package per subject area.

In each package the modules take and return DataFrames, ``queries`` binds them to a folder of
Parquet tables, and ``sql`` provides a plain SQL reference implementation of each result for the tests.
"""
