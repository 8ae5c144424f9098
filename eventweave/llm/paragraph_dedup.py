"""Passages that repeat within and between documents, by MinHash banding of paragraphs.

A paragraph ends with its line, and long lines also end before a word whose hash is the smallest for some
words around. That choice depends on the words alone, so a passage is cut alike wherever it stands, even in
the middle of a line. Paragraphs that collide in a band are compared exactly; components of similar ones are
classes, of which the first occurrence stays.

The ends of a passage lie in paragraphs mixed with other text. So each run of repeated paragraphs grows word by
word to both sides, as far as the words agree with those around another occurrence of its outermost paragraph.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventweave.llm.near_dedup import band_keys
from eventweave.llm.rolling import Buffer, chunks, mix, powers
from eventweave.llm.similar import similar_classes
from eventweave.llm.workers import frugal
from eventweave.llm.working import WorkTables

CUT_REACH = 5
SHINGLE_WORDS = 5
REMEMBERED = 500_000
#: Words by which a run can grow to each side; more than any stretch of ordinary text without a cut.
GROWTH = 64
_EDGES_SQL = "doc_id long, run int, side int, class long, word int, place int, around array<int>, places array<int>"
_PIECES_SQL = "doc_id long, number int, start int, length int, words int, node long"


class Paragraphs:
    """The paragraphs of some texts, as ranges of words."""

    def __init__(self, texts: list[bytes]):
        self.buffer = Buffer(texts, fold_case=True)
        self.word_starts, self.word_ends, owner = self.buffer.words()
        self.words = mix(self.buffer.hash_ranges(self.word_starts, self.word_ends))
        n = len(self.words)
        breaks = np.concatenate(([0], np.cumsum(self.buffer.bytes == ord("\n"))))
        new_line = np.ones(n, bool)
        new_line[1:] = breaks[self.word_starts[1:]] > breaks[self.word_ends[:-1]]
        padded = np.full(n + 2 * CUT_REACH, np.iinfo(np.uint64).max, np.uint64)
        padded[CUT_REACH:CUT_REACH + n] = self.words
        lowest = np.ones(n, bool)
        for shift in range(2 * CUT_REACH + 1):
            if shift != CUT_REACH:
                lowest &= self.words < padded[shift:shift + n]
        self.first = np.flatnonzero(new_line | lowest)
        self.last = np.append(self.first[1:], n)[:len(self.first)]
        self.owner = owner[self.first]
        up, down = powers(n + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.words * up[:n])))
        self.nodes = mix((sums[self.last] - sums[self.first]) * down[self.first]).view(np.int64)

    def shingles(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of the chosen paragraphs end to end, and how many each has (one at least)."""
        first, last = self.first[chosen], self.last[chosen]
        counts = np.maximum(last - first - SHINGLE_WORDS + 1, 1)
        at = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        end, total = np.repeat(last, counts), np.zeros(len(at), np.uint64)
        for k in range(SHINGLE_WORDS):
            inside = at + k < end
            total[inside] = mix(total[inside] + self.words[at[inside] + k], k)
        return total, counts


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Paragraphs]]:
    for batch in batches:
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"].to_pylist()]
        for first, last in chunks(texts):
            yield np.asarray(batch["doc_id"][first:last]), Paragraphs(texts[first:last])


@frugal
def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, cut in _read(batches):
        n = len(cut.first)
        number = np.arange(n) - np.searchsorted(cut.owner, cut.owner)
        start = cut.word_starts[cut.first] - cut.buffer.starts[cut.owner]
        length = cut.word_ends[cut.last - 1] - cut.word_starts[cut.first]
        yield pa.record_batch([pa.array(ids[cut.owner]), *(pa.array(c.astype(np.int32)) for c in (
            number, start, length, cut.last - cut.first)), pa.array(cut.nodes)],
            names=["doc_id", "number", "start", "length", "words", "node"])


def _unseen(cut: Paragraphs, seen: set[int]) -> np.ndarray:
    """One paragraph of each content that the task hasn't met lately, of those with a full shingle."""
    nodes, at = np.unique(cut.nodes, return_index=True)
    keep = (cut.last - cut.first)[at] >= SHINGLE_WORDS
    if len(seen) > REMEMBERED:
        seen.clear()
    known = np.fromiter((n in seen for n in nodes.tolist()), bool, len(nodes))
    seen.update(nodes[keep & ~known].tolist())
    return at[keep & ~known]


def _keys(bands: int, rows: int) -> Callable:
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, cut in _read(batches):
            chosen = _unseen(cut, seen)
            if len(chosen):
                found, counts = cut.shingles(chosen)
                begins = np.cumsum(counts) - counts
                lowest = np.column_stack([np.minimum.reduceat(mix(found, 100 + k), begins) for k in range(bands * rows)])
                yield pa.record_batch([pa.array(band_keys(lowest, rows).ravel()),
                                       pa.array(np.repeat(cut.nodes[chosen], bands))], names=["key", "node"])
    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for _, cut in _read(batches):
        chosen = _unseen(cut, seen)
        found, counts = cut.shingles(chosen) if len(chosen) else (np.zeros(0, np.uint64), np.zeros(0, int))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                                         pa.array((found >> np.uint64(32)).astype(np.uint32).view(np.int32)))
        yield pa.record_batch([pa.array(cut.nodes[chosen]), lists], names=["content", "elements"])


def _ragged(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values.astype(np.int32)))


@frugal
def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both ends of every run with the words beyond them, the nearest first, and where each of those words ends."""
    for batch in batches:
        texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"].to_pylist()]
        for first, last in chunks(texts):
            buffer = Buffer(texts[first:last], fold_case=True)
            starts, ends, owner = buffer.words()
            words = (mix(buffer.hash_ranges(starts, ends)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            runs = batch["runs"][first:last]
            text = np.repeat(np.arange(last - first), np.asarray(runs.value_lengths()))
            run, start, end, left, right = (np.asarray(c) for c in runs.flatten().flatten())
            base, begin, stop = buffer.starts[text], np.searchsorted(owner, text), np.searchsorted(owner, text, side="right")
            for side, place, outermost in ((0, start, left), (1, end, right)):
                at = np.searchsorted(starts, base + place)
                counts = np.minimum(GROWTH, stop - at if side else at - begin)
                step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                beyond = np.repeat(at, counts) + (step if side else -1 - step)
                places = (ends if side else starts)[beyond] - np.repeat(base, counts)
                yield pa.record_batch([
                    pa.array(np.asarray(batch["doc_id"])[first:last][text]), pa.array(run), pa.array(np.full(len(run), side, np.int32)),
                    pa.array(outermost), pa.array((at - begin).astype(np.int32)), pa.array(place),
                    _ragged(words[beyond], counts), _ragged(places, counts)],
                    names=["doc_id", "run", "side", "class", "word", "place", "around", "places"])


def _in_common(one: Column, other: Column) -> Column:
    """How many first elements two arrays share."""
    differs = F.array_position(F.zip_with(one, other, lambda a, b: ~a.eqNullSafe(b)), True)
    return F.coalesce(F.when(differs == 0, F.size(one)).otherwise(differs - 1), F.lit(0)).cast("int")


def _grown(texts: DataFrame, runs: DataFrame, work: WorkTables) -> DataFrame:
    """The runs with the words and bytes they span (``from_word``, ``to_word``, ``start``, ``end``) after growing."""
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("run", "start", "end", "left.class", "right.class")).alias("runs"))
    listed = listed.withColumn("runs", F.col("runs").cast("array<struct<run:int,start:int,end:int,left:bigint,right:bigint>>"))
    edges = work.keep(texts.join(listed, "doc_id").select("doc_id", "text", "runs").mapInArrow(_edges, _EDGES_SQL)
                      .withColumn("key", F.xxhash64("side", "class", "around")), "edges")
    # Equal surroundings count once. In sorted order, the one that shares most words with another is next to it.
    kinds = edges.where(F.size("around") > 0).groupBy("key", "side", "class", "around").agg(F.count("*").alias("n"))
    order = Window.partitionBy("side", "class", F.col("around")[0]).orderBy("around", "key")
    shared = F.greatest(*[_in_common(F.col("around"), f("around").over(order)) for f in (F.lag, F.lead)])
    growth = kinds.select("key", F.when(F.col("n") > 1, F.size("around")).otherwise(shared).alias("more")).where("more > 0")
    more = F.coalesce("more", F.lit(0))
    moved = edges.join(growth, "key", "left").select(
        "doc_id", "run", "side", (F.col("word") + F.when(F.col("side") == 0, -more).otherwise(more)).alias("word"),
        F.when(more > 0, F.element_at("places", F.greatest(more, F.lit(1)))).otherwise(F.col("place")).alias("place"), more.alias("more"))
    ends = moved.groupBy("doc_id", "run").agg(*[
        F.max(F.when(F.col("side") == side, F.col(c))).alias(name) for side, c, name in (
            (0, "word", "from_word"), (1, "word", "to_word"), (0, "place", "start"), (1, "place", "end"),
            (0, "more", "more_left"), (1, "more", "more_right"))])
    later = [F.when(F.col(f"{side}.later"), F.col(f"more_{side}")).otherwise(0) for side in ("left", "right")]
    return runs.drop("start", "end").join(ends, ["doc_id", "run"]).withColumn("removed_words", F.col("removed_words") + later[0] + later[1])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                      min_words: int = 20, bands: int = 4, rows: int = 2) -> DataFrame:
    """One row per repeated passage of a document: ``doc_id``, ``start``, ``length`` (in bytes of its UTF-8),
    ``words``, ``removed_words`` and ``first_doc_id``, the first document with a paragraph of it.

    A passage is a run of successive paragraphs that each occur elsewhere, in the same document or another, with
    equal words (A-Z in lower case) or with a Jaccard similarity of ``threshold`` or more between their sets of five
    successive words; and the equal words around it. Passages under ``min_words`` words are ordinary repetition
    (greetings, license lines) and are left out. ``removed_words`` leaves out paragraphs that are the first of their
    class, by document id and position; they stay. With 4 bands of 2 values a pair at 0.8 is found with a probability
    of 0.98. NULL and empty texts have no paragraphs. Ids have to be unique; rows without one take no part.
    """
    work = WorkTables(docs.sparkSession, "paragraph-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
                        ).where("doc_id is not null")
    keyed = texts.mapInArrow(_keys(bands, rows), "key long, node long")

    def elements_of(nodes: DataFrame) -> DataFrame:
        contents = texts.mapInArrow(_elements, "content long, elements array<int>")
        return (contents.join(nodes, contents["content"] == nodes["node"])
                .groupBy("node", "root").agg(F.array_distinct(F.first("elements")).alias("elements")))

    classes = similar_classes(keyed, elements_of, threshold, work)
    pieces = texts.mapInArrow(_pieces, _PIECES_SQL)
    place = F.struct("doc_id", "number")
    # Most contents occur once and are like no other; only the rest takes part in what follows.
    several = work.keep(pieces.groupBy("node").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                        .join(classes, "node", "left").where((F.col("n") > 1) | F.col("class").isNotNull())
                        .withColumn("class", F.coalesce("class", "node")), "contents")
    heads = several.groupBy("class").agg(F.min("first").alias("first"))
    repeated = several.select("node", "class").join(heads, "class")
    run = F.col("number") - F.row_number().over(Window.partitionBy("doc_id").orderBy("number"))
    later = F.col("first") != place
    outermost = F.struct("number", "class", later.alias("later"))
    runs = work.keep(pieces.join(repeated, "node").withColumn("run", run).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"), F.sum("words").alias("words"),
        F.min(outermost).alias("left"), F.max(outermost).alias("right"),
        F.sum(F.when(later, F.col("words")).otherwise(0)).alias("removed_words"), F.min("first.doc_id").alias("first_doc_id"))
        .where(F.col("words") >= SHINGLE_WORDS).drop("words"), "runs")
    # Runs that have grown into each other are one passage.
    by_place = Window.partitionBy("doc_id").orderBy("from_word", "run")
    reached = F.max("to_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    apart = _grown(texts, runs, work).withColumn("apart", F.coalesce(F.col("from_word") > reached, F.lit(True)).cast("int"))
    words = F.max("to_word") - F.min("from_word")
    return (apart.withColumn("passage", F.sum("apart").over(by_place)).groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"), words.cast("long").alias("words"),
                 F.least(F.sum("removed_words"), words).cast("long").alias("removed_words"), F.min("first_doc_id").alias("first_doc_id"))
            .where(F.col("words") >= min_words).drop("passage"))
