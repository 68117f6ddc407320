"""Readers and writers for dataset directories, CSV feeds, the warehouse, the quarantine and databases."""
