"""Batch jobs that read from input paths and write to output paths. All are safe to rerun, even after a partial run.

Each job returns its main table, read back from storage. Run any job with `python -m hourcast`.
"""
