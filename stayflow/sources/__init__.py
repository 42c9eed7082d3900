"""Readers for stored tables, landed CSV files and dimension folders."""
