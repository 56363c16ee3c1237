"""Readers for the raw competition tables and the cleaned building blocks."""
