"""Reusable DataFrame transformations from which jobs are composed."""
