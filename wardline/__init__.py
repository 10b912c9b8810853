"""Ingest, clean, serve and analyse a weekly county-level hospital admissions feed with Spark."""
