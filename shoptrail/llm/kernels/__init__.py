"""The steps that run inside a task, on one bounded batch of rows at a time."""
