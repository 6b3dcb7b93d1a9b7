"""Batch jobs that write tables: backfills, maintenance and exports."""
