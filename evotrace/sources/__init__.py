"""Readers for line tables and raw log trees."""
