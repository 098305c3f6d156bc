"""Exact analyses beyond the two reports, built on the same attendance rules.

Bookings without a student are excluded. Date-based analyses also exclude lessons whose timestamp
does not start with a valid date.
"""
