"""Comparison helpers for query results."""

from __future__ import annotations

import decimal
import math


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def as_bag(rows) -> list:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=sort_key)
