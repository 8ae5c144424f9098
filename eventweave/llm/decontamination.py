"""Benchmark passages in documents, found by an embedding of edit distance.

A random walk over a text, which reads a character at each step and moves on or stays by a random bit of
step and character, maps texts at a small edit distance to sequences at a small Hamming distance (CGK
embedding). Some sampled positions of the sequence are the key of a window. Windows start at every word of
a benchmark item and at every few words of a document; several walks give a passage several chances to
meet its item.

Many edits, or a short item, leave no window whole. So runs of a few characters are looked up at every
character as well, and places where enough runs of one item lie in its order are hits too. Most of those are
ordinary language: the parts of the item together need more edits than the whole may have. The rest is
verified by the exact edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventweave.llm.rolling import IS_SPACE, chunks, mix
from eventweave.llm.workers import frugal

WALK_STEPS, SAMPLED, WALKS, WORD_STRIDE = 48, 16, 3, 4
MIN_ITEM_CHARS = 48
FILTER_BITS = 20
#: Of a passage with a fifth of its characters edited at random, more runs than the share below stay whole.
RUN_CHARS, RUN_SHARE, LEAST_RUNS = 7, 0.08, 5
PLACE_BITS, ITEM_BITS, SLICE_CHARS = 5, 40, 1 << 16
PART_CHARS = 64
BLOCK_CHARS = 1_000_000
_LEAKS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("edits", pa.int64())])
_FOLD = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_FOLD[IS_SPACE] = ord(" ")


@lru_cache(maxsize=1)
def _walks() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Moves by walk, step and byte; sampled steps by walk; a value for each byte."""
    random = np.random.RandomState(48_271)
    moves = random.randint(0, 2, (WALKS, WALK_STEPS, 256)).astype(np.int64)
    sampled = np.zeros((WALKS, WALK_STEPS), bool)
    for row in sampled:
        row[random.choice(WALK_STEPS, SAMPLED, replace=False)] = True
    return moves, sampled, random.randint(1, 2**62, 256).astype(np.uint64)


def window_keys(text: np.ndarray, starts: np.ndarray, walk: int) -> np.ndarray:
    """Keys of the windows that begin at ``starts``; ``text`` needs WALK_STEPS more bytes than they use."""
    moves, sampled, values = _walks()
    at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
    for step in range(WALK_STEPS):
        signs = text[at]
        if sampled[walk, step]:
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + values[signs]
        at += moves[walk, step][signs]
    return mix(keys)


def _word_starts(text: np.ndarray) -> np.ndarray:
    space = text == ord(" ")
    return np.flatnonzero(~space & np.concatenate(([True], space[:-1])))


def _lower(text: str) -> str:
    """Lower case that keeps every character's position."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _laid_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded texts end to end with spaces after each, one byte for each character, and where each begins."""
    gap = " " * WALK_STEPS
    sizes = np.array([len(t) + WALK_STEPS for t in texts], np.int64)
    signs = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    return _FOLD[signs.astype(np.uint8)], np.cumsum(sizes) - sizes


def _runs(text: np.ndarray, bits: int) -> np.ndarray:
    """A number of ``bits`` bits for the run of characters that begins at each position."""
    count = max(0, len(text) - RUN_CHARS + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(RUN_CHARS):
        runs = runs << np.uint64(8) | text[k:k + count]
    return (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def closest_end(pattern: str, text: str) -> tuple[int, int]:
    """Edit distance of ``pattern`` to the part of ``text`` it is closest to, and where that part ends.

    Myers' bit-parallel search: a column of the distance table is two integers of the pattern's length.
    """
    if (found := text.find(pattern)) >= 0:
        return 0, found + len(pattern)
    places: dict[str, int] = {}
    for i, sign in enumerate(pattern):
        places[sign] = places.get(sign, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, sign in enumerate(text, 1):
        same = places.get(sign, 0)
        across = (((same & up) + up) ^ up) | same | down
        rises, falls = (down | ~(across | up)) & full, up & across
        distance += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & full, falls << 1 & full
        up, down = (falls | ~(same | down | rises)) & full, rises & (same | down)
        best = min(best, (distance, end))
    return best


class BenchmarkIndex:
    """The windows of a block of benchmark items, by walk."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        self.ids, self.max_edits = [i for i, _ in items], max_edits
        self.texts = [" ".join(t.lower().split()) for _, t in items]
        text, begins = _laid_out(self.texts)
        starts = _word_starts(text)
        owner = np.searchsorted(begins, starts, side="right") - 1
        ends = np.append(begins[1:], len(text)) - WALK_STEPS
        inside = ends[owner] - starts >= WALK_STEPS * 3 // 4
        starts, owner = starts[inside], owner[inside]
        self.walks = []
        for walk in range(WALKS):
            keys = window_keys(text, starts, walk)
            order = np.argsort(keys)
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.walks.append((keys[order], owner[order], (starts - begins[owner])[order], seen))

        self._index_runs(text, begins)
        self._index_parts(text, begins)

    def _index_runs(self, text: np.ndarray, begins: np.ndarray) -> None:
        """Items and offsets of all runs, ordered by run."""
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.bits = max(FILTER_BITS, (4 * len(text)).bit_length())
        counts = np.maximum(self.sizes - RUN_CHARS + 1, 0)
        item = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        runs = _runs(text, self.bits)[begins[item] + offset]
        # Less the offset, so that adding a position in a text gives the item and where it would begin there.
        self.places = ((item << ITEM_BITS) + (1 << ITEM_BITS - 1) - offset)[np.argsort(runs, kind="stable")]
        self.run_counts = np.bincount(runs, minlength=1 << self.bits).astype(np.int32)
        self.run_firsts = (np.cumsum(self.run_counts) - self.run_counts).astype(np.int32)

    def _index_parts(self, text: np.ndarray, begins: np.ndarray) -> None:
        """For each part of an item and each character, the positions that hold it, as bits."""
        self.part_counts = -(-self.sizes // PART_CHARS)
        self.part_firsts = np.cumsum(self.part_counts) - self.part_counts
        self.part_signs = np.zeros((self.part_counts.sum(), 256), np.uint64)
        offset = np.arange(self.sizes.sum()) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        part = np.repeat(self.part_firsts, self.sizes) + offset // PART_CHARS
        signs = text[np.repeat(begins, self.sizes) + offset]
        np.bitwise_or.at(self.part_signs, (part, signs), np.uint64(1) << (offset % PART_CHARS).astype(np.uint64))

    def _slack(self, sizes: np.ndarray) -> np.ndarray:
        """How far from its place a passage can begin or end."""
        return (sizes * self.max_edits).astype(np.int64) + (1 << PLACE_BITS)

    def _least_edits(self, text: np.ndarray, items: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Edits that the parts of each item need near its place, each on its own: never more than the whole needs.

        The search of ``closest_end``, for all parts at once.
        """
        counts = self.part_counts[items]
        hit = np.repeat(np.arange(len(items)), counts)
        number = np.arange(len(hit)) - np.repeat(np.cumsum(counts) - counts, counts)
        slack = self._slack(self.sizes[items])[hit]
        order = np.argsort(-slack, kind="stable")
        hit, number, slack = hit[order], number[order], slack[order]
        part = self.part_firsts[items[hit]] + number
        at = places[hit] + number * PART_CHARS - slack
        size = np.minimum(self.sizes[items[hit]] - number * PART_CHARS, PART_CHARS)
        top, one = np.uint64(1) << (size - 1).astype(np.uint64), np.uint64(1)
        up, down = np.full(len(hit), ~np.uint64(0)), np.zeros(len(hit), np.uint64)
        distance, best = size.copy(), size.copy()
        steps = np.arange(PART_CHARS + 2 * slack.max(initial=0))
        for step, n in enumerate(np.searchsorted(-slack, (PART_CHARS - steps) / 2).tolist()):
            same = self.part_signs[part[:n], text.take(at[:n] + step, mode="clip")]
            rising, falling = up[:n], down[:n]
            across = (((same & rising) + rising) ^ rising) | same
            rises, falls = falling | ~(across | rising), rising & across
            distance[:n] += ((rises & top[:n]) != 0).astype(np.int64) - ((falls & top[:n]) != 0)
            np.minimum(best[:n], distance[:n], out=best[:n])
            same |= falling
            rises, falls = rises << one, falls << one
            up[:n], down[:n] = falls | ~(same | rises), rises & same
        return np.bincount(hit, best, minlength=len(items))

    def _dense_places(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items and about where they begin, for places that hold many of an item's runs in order."""
        mask, zero = (1 << ITEM_BITS - PLACE_BITS) - 1, 1 << ITEM_BITS - 1
        still_open = np.zeros(0, np.int64)
        for first in range(0, len(text), SLICE_CHARS):
            runs = _runs(text[first:first + SLICE_CHARS + RUN_CHARS - 1], self.bits)
            counts = self.run_counts[runs]
            at = np.flatnonzero(counts)
            counts = counts[at]
            entry = np.arange(counts.sum()) + np.repeat(self.run_firsts[runs[at]] - (np.cumsum(counts) - counts), counts)
            found = np.concatenate((still_open, self.places[entry] + np.repeat(at + first, counts) >> PLACE_BITS))
            found.sort()
            heads = np.flatnonzero(np.diff(found, prepend=-1))
            places, total = found[heads], np.diff(heads, append=len(found))
            # A passage can lie across the border of two places.
            total[:-1] += total[1:] * (places[1:] == places[:-1] + 1)
            items = places >> ITEM_BITS - PLACE_BITS
            dense = total >= np.maximum(LEAST_RUNS, RUN_SHARE * self.sizes[items])
            yield items[dense], ((places[dense] & mask) + 1 << PLACE_BITS) - zero
            # Items that begin here can have more runs in the next slice.
            reach = first + SLICE_CHARS - self.sizes.max() + zero >> PLACE_BITS
            still_open = found[(found & mask) >= reach - 1]

    def _hits(self, text: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int]]:
        """Text number, item and about where the item begins in the text, in this order."""
        starts = _word_starts(text)[::WORD_STRIDE]
        hits = set()
        for walk, (keys, items, offsets, seen) in enumerate(self.walks):
            found = window_keys(text, starts, walk)
            near = np.flatnonzero(seen[found >> np.uint64(64 - FILTER_BITS)])
            low, high = np.searchsorted(keys, found[near]), np.searchsorted(keys, found[near], side="right")
            for i, a, b in zip(near[high > low], low[high > low], high[high > low]):
                owner = int(np.searchsorted(begins, starts[i], side="right")) - 1
                hits.update((owner, int(items[k]), int(starts[i] - begins[owner] - offsets[k])) for k in range(a, b))
        items, places = (np.concatenate(c) for c in zip(*self._dense_places(text)))
        near = self._least_edits(text, items, places) <= self.max_edits * self.sizes[items]
        items, places = items[near], places[near]
        # A place may begin a little before its text, in the gap.
        owners = np.maximum(np.searchsorted(begins, places + (1 << PLACE_BITS), side="right") - 1, 0)
        hits.update(zip(owners.tolist(), items.tolist(), (places - begins[owners]).tolist()))
        return sorted(hits)

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item, start, length in characters and edits of each passage close to an item."""
        if not self.texts:
            return
        lowered = [_lower(t) for t in texts]
        reported: dict[tuple[int, int], int] = {}
        for owner, item, begin in self._hits(*_laid_out(lowered)):
            pattern, done = self.texts[item], reported.get((owner, item), 0)
            if begin < done:
                continue
            slack = int(self._slack(self.sizes[item]))
            first = max(done, begin - slack)
            # Each kind of white space is one space, so that positions stay those of the document.
            part = "".join(" " if c.isspace() else c for c in lowered[owner][first:max(0, begin + len(pattern) + slack)])
            edits, end = closest_end(pattern, part)
            if edits <= self.max_edits * len(pattern):
                _, back = closest_end(pattern[::-1], part[:end][::-1])
                reported[owner, item] = first + end
                yield owner, self.ids[item], first + end - back, back, edits


def _find(items: list[tuple[int, str]], max_edits: float) -> Callable:
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items, max_edits)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = batch["doc_id"].to_pylist()
            for first, last in chunks(texts):
                rows = [(ids[first + owner], *rest) for owner, *rest in index.search(texts[first:last])]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _LEAKS.types)], schema=_LEAKS)
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.2) -> DataFrame:
    """One row per passage of a document that repeats a benchmark item: ``doc_id``, ``item_id``, ``start``,
    ``length`` (in characters) and ``edits``.

    A passage repeats an item when at most ``max_edits`` times the item's length of edits turn one into the
    other, case and kind of white space aside. Items under 48 characters are too short to tell a leak from
    ordinary language and match nothing, as do NULL ones. Every document is searched in whole; the
    benchmark goes to the tasks in blocks of bounded size, one pass for each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = (benchmark.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
             .where(F.length("text") >= MIN_ITEM_CHARS))
    blocks = max(1, -(-(items.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0) // BLOCK_CHARS))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        leaks = texts.mapInArrow(_find([(r["item_id"], r["text"]) for r in part], max_edits),
                                 "doc_id long, item_id long, start long, length long, edits long")
        found = leaks if found is None else found.unionAll(leaks)
    return found
