"""Readers for source tables and CSV files, and storage for results."""
