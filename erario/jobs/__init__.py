"""Batch jobs that read and write storage. Each can be rerun after a failure."""
