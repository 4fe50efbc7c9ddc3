"""Readers for the input tables, the task parameters, the raw line feed and the task database."""
