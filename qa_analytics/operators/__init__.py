"""Joins, reports, checks, rankings and algorithms over the typed tables."""
