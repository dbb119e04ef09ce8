"""Runnable jobs: reports over the raw inputs, subject pipelines and backfills."""
