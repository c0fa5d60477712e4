"""Batch jobs that modify persistent state: setup, publishing, loading and snapshots."""
