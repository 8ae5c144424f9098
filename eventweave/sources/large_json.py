"""Records of JSON arrays that are too large for one worker.

Spark reads a file in byte ranges and cuts it into pieces at every '}'. Whether such a brace ends a record
depends on all that comes before it: quotes and nesting. A first pass therefore goes through each range
twice, as if it began outside and inside a text, and keeps only totals. Chained through the file, these give
each range its true beginning and the number of records before it. A second pass then cuts out the records.
Only a record that lies across two ranges is moved between tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventweave.functions.json import OBJECT, field_columns, read_json
from eventweave.operators.conform import conform_to_spec
from eventweave.spec import TableSpec

_COUNTS = ["odd_quotes", "opened_outside", "opened_inside", "brackets_outside", "brackets_inside"]
_TOTALS = ("file_path string, range_start long, began_inside boolean, ends_inside boolean, depth long, "
           "brackets long, closed array<struct<level long, times long>>")
_STARTS = "file_path string, range_start long, inside boolean, depth long, records_before long"
_PIECES = "file_path string, record_index long, range_start long, whole boolean, ended boolean, text string"
_TOTALS_ARROW = pa.schema([
    ("file_path", pa.string()), ("range_start", pa.int64()), ("began_inside", pa.bool_()), ("ends_inside", pa.bool_()),
    ("depth", pa.int64()), ("brackets", pa.int64()),
    ("closed", pa.list_(pa.struct([("level", pa.int64()), ("times", pa.int64())])))])
_PIECES_ARROW = pa.schema([("file_path", pa.string()), ("record_index", pa.int64()), ("range_start", pa.int64()),
                           ("whole", pa.bool_()), ("ended", pa.bool_()), ("text", pa.string())])


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The files' text up to each '}', in order within each byte range, with what the text contains."""
    plain = F.regexp_replace("value", r"(?s)\\.", "")  # no escaped quotes or backslashes
    texts = r'"[^"]*("|\z)'
    outside = F.regexp_replace(plain, texts, "")
    inside = F.regexp_replace(F.concat(F.lit('"'), plain), texts, "")
    return (spark.read.option("lineSep", "}").option("pathGlobFilter", "*.json").text(folder)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("range_start"), "value",
                    (_count(plain, '"') % 2).alias("odd_quotes"),
                    _count(outside, "{").alias("opened_outside"), _count(inside, "{").alias("opened_inside"),
                    (_count(outside, "[") - _count(outside, "]")).alias("brackets_outside"),
                    (_count(inside, "[") - _count(inside, "]")).alias("brackets_inside")))


def _ranges(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The parts of a batch that come from one byte range each."""
    if not batch.num_rows:
        return
    paths = np.asarray(batch["file_path"].dictionary_encode().indices)
    starts = np.asarray(batch["range_start"])
    new = np.flatnonzero((paths[1:] != paths[:-1]) | (starts[1:] != starts[:-1])) + 1
    for low, high in zip([0, *new], [*new, batch.num_rows]):
        yield (batch["file_path"][low].as_py(), int(starts[low])), batch.slice(low, high - low)


def _follow(part: pa.RecordBatch, inside: bool, depth: int) -> tuple[np.ndarray, np.ndarray, bool, int]:
    """Follow quotes and nesting through pieces.

    Returns for each piece whether its brace closes an object, the depth after it, then the final state
    (inside a text or not) and the balance of square brackets.
    """
    odd, out_open, in_open, out_square, in_square = (np.asarray(part[c]).astype(np.int64) for c in _COUNTS)
    before = (np.cumsum(odd) - odd + inside) % 2 == 1
    closes = before == (odd == 1)
    depths = depth + np.cumsum(np.where(before, in_open, out_open) - closes)
    return closes, depths, not closes[-1], int(np.where(before, in_square, out_square).sum())


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two rows per byte range: its totals if it began outside a text, and if inside."""
    def rows(key, ways):
        return pa.RecordBatch.from_pylist([
            {"file_path": key[0], "range_start": key[1], "began_inside": began, "ends_inside": inside, "depth": depth,
             "brackets": brackets, "closed": [{"level": int(k), "times": int(n)} for k, n in closed.items()]}
            for began, (inside, depth, brackets, closed) in ways.items()], schema=_TOTALS_ARROW)

    key, ways = None, {}
    for batch in batches:
        for found, part in _ranges(batch):
            if found != key:
                if key:
                    yield rows(key, ways)
                key, ways = found, {began: (began, 0, 0, Counter()) for began in (False, True)}
            for began, (inside, depth, brackets, closed) in ways.items():
                closes, depths, inside, more = _follow(part, inside, depth)
                closed.update(dict(zip(*np.unique(depths[closes], return_counts=True))))
                ways[began] = (inside, int(depths[-1]), brackets + more, closed)
    if key:
        yield rows(key, ways)


def _chain(ranges: pd.DataFrame) -> pd.DataFrame:
    """The true beginning of every byte range of one file."""
    inside, depth, records, brackets, out = False, 0, 0, 0, []
    for row in ranges.sort_values("range_start").itertuples():
        if row.began_inside != inside:
            continue
        if not out or out[-1][1] != row.range_start:
            out.append((row.file_path, row.range_start, inside, depth, records))
            records += sum(c["times"] for c in row.closed if c["level"] == -depth)
            inside, depth, brackets = row.ends_inside, depth + row.depth, brackets + row.brackets
    # The text after the last brace counts as closed by one more, which leaves a complete array at -1.
    if inside or depth != -1 or brackets:
        raise ValueError(f"{ranges['file_path'].iloc[0]} is not one complete JSON array of objects")
    return pd.DataFrame(out, columns=["file_path", "range_start", "inside", "depth", "records_before"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each byte range; what lies across its ends comes as parts that are not ``whole``."""
    key, held, index, begun, inside, depth = None, [], 0, True, False, 0

    def row(ended: bool, parts: list[str]) -> tuple:
        text = "}".join(parts) + "}"
        return (key[0], index, key[1], begun and ended, ended, text.lstrip("[, \t\r\n") if begun else text)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES_ARROW)], schema=_PIECES_ARROW)

    for batch in batches:
        out = []
        for found, part in _ranges(batch):
            if found != key:
                if held:
                    out.append(row(False, held))
                inside, depth, index = (part[c][0].as_py() for c in ("inside", "depth", "records_before"))
                if inside is None:
                    raise RuntimeError(f"{found[0]} was split differently in the second pass; run the load again")
                key, held, begun = found, [], not inside and depth == 0
            closes, depths, inside, _ = _follow(part, inside, depth)
            depth, texts, low = int(depths[-1]), part["value"].to_pylist(), 0
            for high in np.flatnonzero(closes & (depths == 0)) + 1:
                out.append(row(True, held + texts[low:high]))
                held, begun, index, low = [], True, index + 1, high
            held += texts[low:]
        if out:
            yield batch_of(out)
    if held:
        yield batch_of([row(False, held)])


def array_records(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """``file_path``, ``record_index`` (from 0) and ``record`` (JSON text) of every object in the arrays of a folder.

    Takes the ``*.json`` files of ``folder``, each one array of objects, of any size and with any line breaks.
    A file that is cut off raises an error. The records are written once, to ``work_dir``.
    """
    pieces = _pieces(spark, folder)
    totals = pieces.drop("value").mapInArrow(_totals, _TOTALS)
    starts = totals.groupBy("file_path").applyInPandas(_chain, _STARTS)
    # One short row per byte range read, so 100 TB in ranges of 128 MB make fewer than a million.
    placed = pieces.join(F.broadcast(starts), ["file_path", "range_start"], "left")
    placed.mapInArrow(_cut, _PIECES).write.partitionBy("whole").parquet(work_dir)
    saved = spark.read.schema(_PIECES).parquet(work_dir)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("range_start", "text"))), lambda part: part["text"])
    across = (saved.where(~F.col("whole")).groupBy("file_path", "record_index")
              .agg(F.max("ended").alias("ended"), F.array_join(in_order, "").alias("record"))
              .where("ended").drop("ended"))
    return saved.where("whole").select("file_path", "record_index", F.col("text").alias("record")).unionByName(across)


def load_arrays(spark: SparkSession, folder: str, spec: TableSpec, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows typed by the spec, and refused records, of a folder of large arrays.

    Both have ``file_path`` and ``record_index``. Empty strings become NULL; lengths are not checked.
    An array element that is no object raises an error.
    """
    read = (array_records(spark, folder, work_dir)
            .select("file_path", "record_index", read_json(F.col("record"), spec.column_names).alias("json")))
    known = F.when(F.col("json.kind") == OBJECT, F.col("json.records")[0]).otherwise(F.raise_error(F.concat(
        F.col("file_path"), F.lit(": no object at position "), F.col("record_index").cast("string"))))
    records = (read.select("file_path", "record_index", known.alias("record"))
               .select("file_path", "record_index", *field_columns(F.col("record"), spec.column_names)))
    return conform_to_spec(records, spec, ["file_path", "record_index"])
