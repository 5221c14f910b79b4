"""Exactly-once ingestion, repair and analysis of wind-turbine telemetry on PySpark."""
