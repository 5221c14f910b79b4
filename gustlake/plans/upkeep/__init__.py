"""Maintenance plans that restructure, clean and combine bronze tables."""
