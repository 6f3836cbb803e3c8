"""Builds, table publication, merges and runnable jobs."""
