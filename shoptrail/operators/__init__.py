"""Reusable DataFrame transformations.

All are designed for skewed data, where one session, user, page or category may account for a large share of the rows.
"""
