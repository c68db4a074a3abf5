"""Readers for the source tables and their canonical mappings."""
