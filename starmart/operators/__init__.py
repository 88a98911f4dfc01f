"""Reusable table operations: deduplication, surrogate keys, loads, checks, generators."""
