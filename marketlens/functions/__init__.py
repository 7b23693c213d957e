"""Reusable column expressions and distributed ordering and statistics helpers."""
