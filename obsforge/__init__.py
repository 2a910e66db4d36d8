"""Spark jobs that ingest, clean, enrich and model hourly weather and energy observations."""

__version__ = "0.1.0"
