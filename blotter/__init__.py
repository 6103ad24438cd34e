"""Incident analytics on Spark: ingest, clean, model, validate and analyse
time-stamped, geo-located incident records with DataFrame operators."""

__version__ = "0.1.0"
