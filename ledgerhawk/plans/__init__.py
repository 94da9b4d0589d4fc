"""Query plan helpers for materialization, broadcasting and concurrent execution."""
