"""Batch jobs that write and maintain stored files and tables."""
