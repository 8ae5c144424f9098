"""Relational operators of the loads: conforming, upserts and set operations."""
