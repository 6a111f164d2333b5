"""Batch jobs that write data: ingestion, publishing and table maintenance."""
