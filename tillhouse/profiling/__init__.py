"""Profiling and cleaning of raw invoice lines before validation."""
