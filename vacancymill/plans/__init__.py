"""Batch jobs that transform postings from raw search pages into published snapshots."""
