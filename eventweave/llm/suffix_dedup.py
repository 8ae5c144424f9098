"""Removal of long byte strings that occur more than once, by a logarithmic family of suffix indexes.

Every batch of documents gets an index of its own: a table of suffixes. It is sorted and scanned together
with the indexes that exist already, which shows the long matches between new and earlier documents, and
equal-sized indexes are then merged, so that n batches leave about log2(n) of them.

The suffix arrays are sparse. Of all 200-byte windows that overlap, most share the place where a shorter
string inside them has its smallest hash, their anchor. Only suffixes at anchors are kept, with a hash of the
whole stretch of windows that share the anchor. Stretches that occur twice are repeated as a whole; where an
anchor occurs in different stretches, their windows are compared one by one. So the result is exact.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from eventweave.llm.rolling import Buffer, chunks, mix, slices
from eventweave.llm.workers import frugal
from eventweave.llm.working import WorkTables

ANCHOR_SHARE = 0.6
SEGMENT_BYTES = 8 << 20
_PLACE_BITS = np.uint64(24)
_SUFFIXES = "anchor long, stretch long, doc_id long, at long, windows int, copies int, salt long"


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def stretches(buffer: Buffer, size: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash, text number, first window (in the text) and number of windows."""
    anchor = max(1, int(size * ANCHOR_SHARE))
    places = np.arange(max(0, len(buffer.bytes) - anchor + 1))
    hashes = mix(buffer.hash_ranges(places, places + anchor))
    lowest = (hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    reach, left = 1, size - anchor + 1
    while reach < left:
        step = min(reach, left - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    starts = np.arange(len(lowest))
    owner = np.searchsorted(buffer.ends, starts)
    inside = starts + size <= buffer.ends[owner]
    starts, owner = starts[inside], owner[inside]
    at = (lowest[inside] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (np.diff(starts) != 1)))[:len(starts)])
    windows = np.diff(np.append(first, len(starts)))
    begin, at, owner = starts[first], at[first], owner[first]
    whole = mix(buffer.hash_ranges(begin, begin + windows + size - 1) ^ mix((at - begin).astype(np.uint64)))
    return hashes[at].view(np.int64), whole.view(np.int64), owner, begin - buffer.starts[owner], windows


def _suffixes(size: int) -> Callable:
    def rows(ids: np.ndarray, texts: list[bytes], offset: int) -> pa.RecordBatch:
        anchor, whole, owner, at, windows = stretches(Buffer(texts), size)
        # Only the first of equal stretches meets those of other tasks. The others are known to be repeated; a
        # salt of their own keeps a very frequent string from filling one task.
        _, first, same, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        leads = first[same] == np.arange(len(whole))
        copies = np.where(leads, copies[same], 2).astype(np.int32)
        salt = np.where(leads, 0, mix((ids[owner] + (at << 20)).astype(np.uint64)).view(np.int64) | 1)
        columns = (anchor, whole, ids[owner], at + offset, windows.astype(np.int32), copies, salt)
        return pa.record_batch([pa.array(c) for c in columns],
                               names=["anchor", "stretch", "doc_id", "at", "windows", "copies", "salt"])

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            texts, ids = [_encoded(t) for t in batch["text"].to_pylist()], np.asarray(batch["doc_id"])
            for first, last in chunks(texts):
                if len(texts[first]) <= SEGMENT_BYTES:
                    yield rows(ids[first:last], texts[first:last], 0)
                    continue
                for offset in range(0, len(texts[first]), SEGMENT_BYTES):
                    yield rows(ids[first:last], [texts[first][offset:offset + SEGMENT_BYTES + size - 1]], offset)
    return run


class SuffixIndexFamily:
    """Indexes of earlier batches, each twice as large as the next or more.

    ``matches`` are the stretches in which a scan has found repeats: ``sure`` ones are repeated as a whole;
    the windows of ``listed`` ones have to be compared.
    """

    def __init__(self, work: WorkTables, size: int):
        self.work, self.size = work, size
        self.levels: list[tuple[int, str, DataFrame]] = []
        self.matches: DataFrame | None = None
        self._written = 0

    def _keep(self, rows: DataFrame, name: str) -> tuple[str, DataFrame]:
        self._written += 1
        name = f"{name}-{self._written}"
        return name, self.work.keep(rows, name)

    def add(self, texts: DataFrame, last: bool = False) -> None:
        """Scans a batch (``doc_id``, ``text``) against all levels; ``last``: no other batch will need its index."""
        new = texts.mapInArrow(_suffixes(self.size), _SUFFIXES)
        if not last:
            name, new = self._keep(new, "index")
        rows = new.withColumn("new", F.lit(True))
        # A salted suffix never meets another batch, so the levels are read without theirs.
        for _, _, level in self.levels:
            rows = rows.unionAll(level.where("salt = 0").withColumn("new", F.lit(False)))
        by_anchor = Window.partitionBy("anchor", "salt")
        by_stretch = Window.partitionBy("anchor", "salt", "stretch")
        found = (rows.withColumn("equal", F.sum("copies").over(by_stretch))
                 .withColumn("number", F.row_number().over(by_stretch.orderBy("doc_id", "at")))
                 .withColumn("several", F.min("stretch").over(by_anchor) != F.max("stretch").over(by_anchor))
                 .withColumn("fresh", F.max("new").over(by_anchor))
                 .where(F.col("fresh") & (F.col("several") | (F.col("equal") > 1)))
                 .select("doc_id", "at", "windows", (F.col("equal") > 1).alias("sure"),
                         (F.col("several") & (F.col("number") == 1)).alias("listed")))
        _, found = self._keep(found, "matches")
        self.matches = found if self.matches is None else self.matches.unionAll(found)
        if not last:
            self.levels.append((1, name, new))
            self._merge()

    def _merge(self) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] >= self.levels[-2][0]:
            (n, old, a), (m, older, b) = self.levels.pop(), self.levels.pop()
            merged = a.unionAll(b).where("salt = 0").repartition("anchor").sortWithinPartitions("anchor")
            self.levels.append((n + m, *self._keep(merged, "index")))
            self.work.drop(old, older)


@frugal
def _deflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 100):
        packed = [zlib.compress(_encoded(t), 1) for t in batch["text"].to_pylist()]
        yield pa.record_batch([batch["doc_id"], pa.array(packed, pa.binary())], names=["doc_id", "packed"])


def _windows(size: int) -> Callable:
    """The hash of every window of the listed stretches."""
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            for doc_id, packed, found in zip(batch["doc_id"].to_pylist(), batch["packed"].to_pylist(), batch["found"]):
                spans = np.array([(s["at"], s["windows"]) for s in found.as_py() if s["listed"]], np.int64).reshape(-1, 2)
                if not len(spans):
                    continue
                text = zlib.decompress(packed)
                for offset in range(0, len(text), SEGMENT_BYTES):
                    here = spans[(spans[:, 0] >= offset) & (spans[:, 0] < offset + SEGMENT_BYTES)]
                    if not len(here):
                        continue
                    buffer = Buffer([text[offset:offset + SEGMENT_BYTES + size - 1]])
                    at = np.repeat(here[:, 0] - offset - np.cumsum(here[:, 1]) + here[:, 1], here[:, 1])
                    at = np.unique(at + np.arange(len(at)))
                    hashes = mix(buffer.hash_ranges(at, at + size)).view(np.int64)
                    yield pa.record_batch([pa.array(hashes), pa.array(np.full(len(at), doc_id)), pa.array(at + offset)],
                                          names=["window", "doc_id", "at"])
    return run


def _cut(size: int) -> Callable:
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            rows = []
            for doc_id, packed, found, single in zip(*(batch[c].to_pylist() for c in ("doc_id", "packed", "found", "single"))):
                text = zlib.decompress(packed)
                edges = np.zeros(len(text) + 1, np.int32)
                spans = [(s["at"], s["at"] + s["windows"] + size - 1) for s in found if s["sure"]]
                spans = np.array(spans + [(at, at + size) for at in single or ()], np.int64).reshape(-1, 2)
                np.add.at(edges, spans[:, 0], 1)
                np.add.at(edges, spans[:, 1], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(np.diff(np.concatenate(([False], gone)).astype(np.int8)) == 1))
                rows.append((doc_id, int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
            if rows:
                columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))
                yield pa.record_batch([pa.array(c, t) for c, t in columns], names=["doc_id", "removed", "runs", "rest"])
    return run


@frugal
def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 100):
        texts = [_encoded(t) for t in batch["text"].to_pylist()]
        yield pa.record_batch([batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()),
                               pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                              names=["doc_id", "n_bytes", "all"])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 200,
                            batches: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    Removes every byte that lies in a string of ``size`` bytes of UTF-8 which also starts anywhere else, in
    the same document or another; matches may overlap and never cross documents. ``n_spans`` counts the
    maximal removed runs, ``kept_sha256`` is the digest of what is left. NULL texts are empty; texts shorter
    than ``size`` stay whole. The documents go through the index family in ``batches`` parts, with the same
    result for any number; ids must be unique.
    """
    work = WorkTables(docs.sparkSession, "suffix-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    family = SuffixIndexFamily(work, size)
    for batch in range(batches):
        part = texts if batches == 1 else texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        family.add(part, last=batch == batches - 1)
    found = family.matches.groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows", "sure", "listed")).alias("found"))
    touched = work.keep(texts.mapInArrow(_deflate, "doc_id long, packed binary").join(found, "doc_id"), "touched")
    again = (touched.mapInArrow(_windows(size), "window long, doc_id long, at long")
             .withColumn("times", F.count("*").over(Window.partitionBy("window"))).where("times > 1")
             .groupBy("doc_id").agg(F.collect_list("at").alias("single")))
    cut = (touched.join(again, "doc_id", "left").select("doc_id", "packed", "found", "single")
           .mapInArrow(_cut(size), "doc_id long, removed long, runs long, rest string"))
    whole = texts.mapInArrow(_whole, "doc_id long, n_bytes long, all string")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("runs", F.lit(0)).alias("n_spans"), F.coalesce("rest", "all").alias("kept_sha256"))
