"""Readers and writers for input tables, CSV folders, keyed stores and job outputs."""
