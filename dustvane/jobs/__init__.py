"""Batch jobs that write to paths given by the caller."""
