"""Batch jobs that write or serve data. All paths and processing times are passed as arguments."""
