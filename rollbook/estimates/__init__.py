"""Approximate queries with a small, known error, computed from bounded-size sketches."""
