"""Reusable DataFrame operators: deduplication, history rolls, windows, checks."""
