"""Whole jobs: each takes ``(spark, folder)``, loads the tables it reads from ``folder`` and returns a DataFrame."""
