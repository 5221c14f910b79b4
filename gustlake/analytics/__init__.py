"""Turbine telemetry analytics: metrics, approximate aggregates and machine learning models."""
