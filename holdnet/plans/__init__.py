"""Whole jobs, one function per query, each reading its tables from a data folder."""
