"""Batch jobs that read from and write to the lake. All jobs are safe to rerun."""
