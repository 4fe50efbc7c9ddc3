"""Builders for small shop datasets and helpers for comparing results."""
