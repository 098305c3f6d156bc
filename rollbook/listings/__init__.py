"""Operational listings for the school office.

Each listing applies a single report rule or operator in isolation, which also makes it the
quickest way to trace an unexpected metric back to its source rows.
"""
