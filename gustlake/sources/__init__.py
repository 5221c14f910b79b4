"""Data sources and sinks: landing folders, message logs, archives and source tables."""
