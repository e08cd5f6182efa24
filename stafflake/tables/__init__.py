"""Directory conventions that let plain Parquet tables recover from interrupted writes.

They assume one writer per table at a time, and never delete files directly.
"""
