"""Batch jobs for data preparation, search and table maintenance."""
