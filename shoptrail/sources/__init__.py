"""Readers for the input tables, and storage for results, state and intermediate data."""
