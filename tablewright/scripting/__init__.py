"""Execution of user-supplied SQL: parameterized queries and resumable scripts."""
