"""Reusable DataFrame operators: checks, cleansing, picking, ranking, graphs."""
