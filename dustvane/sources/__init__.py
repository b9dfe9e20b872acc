"""Readers and writers for tables, JSON Lines files, message topics, job output and reports."""
