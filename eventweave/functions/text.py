"""Text rules of the loads: empty strings, declared lengths and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def empty_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """The batch rule: an empty string is stored as NULL (only spaces is not empty)."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def cut_trailing_spaces(value: Column) -> Column:
    """Remove trailing space characters only (not tabs or other white space)."""
    return F.rtrim(value)


def over_length(value: Column, limit: int) -> Column:
    """True when the value, trailing spaces removed, has more code points than ``limit``."""
    return F.length(cut_trailing_spaces(value)) > F.lit(limit)


def any_over_length(lengths: dict[str, int]) -> Column:
    """True when any of the declared-length columns is too long; never NULL."""
    checks = [F.coalesce(over_length(F.col(c), n), F.lit(False)) for c, n in lengths.items()]
    if not checks:
        return F.lit(False)
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def fit_lengths(df: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Cut the trailing spaces that take a value beyond its declared length.

    Rows that are too long even without trailing spaces must be filtered out
    (quarantined) before this; their values are left as they are.
    """
    return df.withColumns({
        c: F.when(F.length(F.col(c)) > n, cut_trailing_spaces(F.col(c))).otherwise(F.col(c))
        for c, n in lengths.items()
    })


def length_violations(df: DataFrame, lengths: dict[str, int], carry: list[str]) -> DataFrame:
    """One row per (row, violating column): ``column_name``, the carried columns and ``char_length``."""
    entries = [
        F.struct(F.lit(c).alias("column_name"),
                 F.length(cut_trailing_spaces(F.col(c))).cast("int").alias("char_length"),
                 F.lit(n).alias("limit"))
        for c, n in lengths.items()
    ]
    exploded = df.select(*carry, F.explode(F.filter(F.array(*entries),
                                                    lambda e: e["char_length"] > e["limit"])).alias("v"))
    return exploded.select(F.col("v.column_name").alias("column_name"), *carry,
                           F.col("v.char_length").alias("char_length"))


def coalesce_label(value: Column, label: str = "none") -> Column:
    """Show a missing value as a label; an empty string keeps its value."""
    return F.coalesce(value, F.lit(label))
