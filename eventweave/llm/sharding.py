"""Shards of nearly equal size in bytes, by sampled splitters.

Records have a place in one order: texts by a hash, equal texts side by side, their rows by a hash of the
id. A sample of places, drawn in proportion to size, gives the boundaries of many small ranges. Their real
sizes are then measured; a range that is too full gets boundaries of its own, until none is. Boundaries lie
between texts; only the rows of one text that overfill a range by themselves are cut. Whole ranges in order
form the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventweave.llm.samples import draw
from eventweave.llm.working import WorkTables

ROW_BITS = 32  # of a place; the bits above them are the text's


def _range_of(place: Column, bounds: np.ndarray) -> Column:
    @F.pandas_udf("int")
    def find(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places.to_numpy(), side="right").astype(np.int32))

    return find(place)


def _sample(rows: DataFrame, rate: float, seed: int) -> np.ndarray:
    """Sorted places of a sample in which a row comes ``rate`` times its size on average."""
    times = F.floor(F.col("size") * rate + draw(F.struct("doc_id", "place"), seed))
    drawn = rows.select("place", times.alias("times")).where("times > 0").toArrow()
    return np.sort(np.repeat(np.array(drawn["place"], np.int64), np.array(drawn["times"], np.int64)))


def _between_texts(places: np.ndarray) -> np.ndarray:
    """The place where each text begins; for a text that was drawn more than once also the place after it."""
    texts, times = np.unique(places >> ROW_BITS, return_counts=True)
    return np.concatenate([texts, texts[times > 1] + 1]) << ROW_BITS


def shard_by_bytes(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                   row_bytes: int = 16, ranges_per_shard: int = 50, samples_per_range: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the UTF-8 length of the text plus ``row_bytes``. Shards hold nearly equal sums of sizes:
    they differ by about two ranges, that is a twenty-fifth, or by the largest document. ``slot`` counts a
    shard's rows from 0. NULL texts count as empty. Equal texts share a shard, unless together they are
    larger than two ranges. The driver holds the sample (``shards * ranges_per_shard * samples_per_range``
    places) and the sizes of the ranges, whatever the number of documents.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    by_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 34), ROW_BITS)
    by_row = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(7)), 64 - ROW_BITS)
    rows = WorkTables(spark, "sharding").keep(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(row_bytes).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), by_text.bitwiseOR(by_row).alias("place")), "rows")
    total = rows.agg(F.sum("size").alias("n")).first()["n"] or 0
    target = total / (shards * ranges_per_shard)
    sample = _sample(rows, samples_per_range / target, 1) if total else np.zeros(0, np.int64)
    bounds = np.unique(_between_texts(sample[samples_per_range - 1::samples_per_range]))
    seed = 1
    while True:
        numbered = rows.withColumn("range", _range_of(F.col("place"), bounds))
        sizes = numbered.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"),
                                              F.min("place").alias("low"), F.max("place").alias("high")
                                              ).orderBy("range").toPandas()
        full = sizes[(sizes["bytes"] > 2 * target) & (sizes["low"] < sizes["high"])]
        if full.empty:
            break
        seed += 1
        inside = numbered.where(F.col("range").isin(full["range"].tolist()))
        extra = _sample(inside, samples_per_range / target, seed)[samples_per_range // 2::samples_per_range // 2]
        # The highest place splits off at least one text or row, so that every turn makes progress.
        one_text = full["low"] // 2**ROW_BITS == full["high"] // 2**ROW_BITS
        cut = np.isin(np.searchsorted(bounds, extra, side="right"), full["range"][one_text])
        highest = full["high"].to_numpy(np.int64)
        bounds = np.unique(np.concatenate([bounds, extra[cut], highest[one_text], _between_texts(extra[~cut]),
                                           highest[~one_text] >> ROW_BITS << ROW_BITS]))
    middle = sizes["bytes"].cumsum() - sizes["bytes"] / 2
    sizes["shard"] = np.minimum(shards - 1, middle * shards // max(total, 1)).astype(int)
    sizes["first_slot"] = sizes.groupby("shard")["rows"].cumsum() - sizes["rows"]
    ranges = spark.createDataFrame([tuple(map(int, r)) for r in sizes[["range", "shard", "first_slot"]].to_numpy()],
                                   "range int, shard int, first_slot long")
    within = F.row_number().over(Window.partitionBy("range").orderBy("place", "doc_id"))
    return (numbered.join(F.broadcast(ranges), "range")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + within - 1).alias("slot")))
