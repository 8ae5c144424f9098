"""Exact deduplication of whole texts by Grace hashing.

Records are dealt to buckets by a hash of their content. Each bucket fills a table of bounded size that
compares complete contents (a Python ``dict``, which is an open-addressing hash table). What finds no
room is spilled: written to the shared folder and dealt out again by another hash, until nothing is
left. The same table first runs where the texts are read, so that a text with very many copies leaves
each task once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from eventweave.llm.rolling import SPACES, slices
from eventweave.llm.workers import frugal
from eventweave.llm.working import WorkTables

RECORDS = pa.schema([("content", pa.binary()), ("text_sha256", pa.string()), ("keep_id", pa.int64()),
                     ("group_size", pa.int64())])
RECORDS_SQL = "content binary, text_sha256 string, keep_id long, group_size long"
OUTPUT_BYTES = 8 << 20


def squeeze(text: str | None) -> bytes:
    """UTF-8 of a text with each run of ASCII white space as one space; NULL gives the empty text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    inner = b" ".join(raw.split())
    if not inner:
        return raw[:1] and b" "
    return b" " * (raw[0] in SPACES) + inner + b" " * (raw[-1] in SPACES)


@F.pandas_udf(T.StringType())
def squeezed_sha256(texts: pd.Series) -> pd.Series:
    """Lower-case hex SHA-256 of each text after :func:`squeeze`."""
    return pd.Series([hashlib.sha256(squeeze(t)).hexdigest() for t in texts], dtype=object)


def _emit(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    held, first = 0, 0
    for i, row in enumerate(rows, 1):
        held += len(row[0] or b"") + 100
        if held > OUTPUT_BYTES or i == len(rows):
            columns = zip(*rows[first:i])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, RECORDS.types)], schema=RECORDS)
            held, first = 0, i


def _lower(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _table(records: Iterator[list[tuple]], capacity: int, settle: bool) -> Iterator[pa.RecordBatch]:
    """Merges records of equal content while the table has room and passes on the others as they are.

    ``settle``: the table sees all records of its contents, so that it can give each group's digest and
    leave out the content; a row that still has its content was spilled.
    """
    table: dict[bytes, list] = {}
    held = 0
    for rows in records:
        spilled = []
        for content, keep_id, size in rows:
            entry = table.get(content)
            if entry:
                entry[0], entry[1] = _lower(entry[0], keep_id), entry[1] + size
            elif held < capacity:
                table[content] = [keep_id, size]
                held += len(content) + 200
            else:
                spilled.append((content, None, keep_id, size))
        yield from _emit(spilled)
    if settle:
        yield from _emit([(None, hashlib.sha256(c).hexdigest(), *e) for c, e in table.items()])
    else:
        yield from _emit([(c, None, *e) for c, e in table.items()])


def _combine(capacity: int) -> Callable:
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ([(squeeze(t), i, 1) for i, t in zip(b["id"].to_pylist(), b["text"].to_pylist())] for b in slices(batches))
        return _table(rows, capacity, settle=False)
    return run


def _bucket(capacity: int) -> Callable:
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (list(zip(*(b[c].to_pylist() for c in ("content", "keep_id", "group_size")))) for b in slices(batches))
        return _table(rows, capacity, settle=True)
    return run


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                table_bytes: int = 48 << 20) -> DataFrame:
    """One row for each different text: ``text_sha256``, ``keep_id`` (its smallest id), ``group_size``.

    ``table_bytes`` bounds the memory of a task's table. NULL texts are empty texts.
    """
    work = WorkTables(docs.sparkSession, "exact-dedup")
    records = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .mapInArrow(_combine(table_bytes // 3), RECORDS_SQL))
    settled, level = None, 0
    while True:
        dealt = records.repartition(F.xxhash64("content", F.lit(level)))
        level_rows = work.keep(dealt.mapInArrow(_bucket(table_bytes), RECORDS_SQL), f"level-{level}")
        done = level_rows.where(F.col("content").isNull()).select("text_sha256", "keep_id", "group_size")
        settled = done if settled is None else settled.unionAll(done)
        records, level = level_rows.where(F.col("content").isNotNull()), level + 1
        if records.isEmpty():
            return settled


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space becomes one space; NULL
    counts as empty. Of equal texts the row with the smallest id stays. Rows that repeat an id with the
    same text have one decision, as they cannot be told apart; a row without an id stays only when no
    equal text has one. Other columns are ignored.
    """
    members = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                          squeezed_sha256(F.col(text_col).cast("string")).alias("text_sha256"))
    members = WorkTables(docs.sparkSession, "exact-dedup").keep(members, "digests")
    groups = text_groups(docs, id_col, text_col)
    return members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents whose id is not among those in the ``doc_id`` column of ``dropped``, columns unchanged."""
    gone = dropped.select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")
