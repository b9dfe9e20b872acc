"""Reusable DataFrame transformations shared by batch jobs, streaming jobs and analytics."""
