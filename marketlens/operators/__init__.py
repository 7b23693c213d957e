"""Operators: pure DataFrame-in, DataFrame-out functions grouped by domain."""
