"""Ranked, faceted, role-aware search, evaluated in batch over a table of searches."""
