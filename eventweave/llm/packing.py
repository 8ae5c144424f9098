"""Packing of tokenized documents into training sequences of a fixed length.

Bounded-space online packing: each task keeps a fixed number of open sequences. A document goes where it
leaves the least room; when it fits nowhere, the fullest sequence is closed and a new one opened. What is
still open at the end of the tasks is packed again, the leftovers of several tasks as one group, then those of
several groups, until one group holds them all.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from eventweave.llm.workers import frugal
from eventweave.llm.working import WorkTables

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                   ("open_in", pa.int64())])
PIECE_SQL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
             "`offset` long, open_in long")
KNOWN_WORDS = 1_000_000
#: Words whose ids a worker process still knows in its next task, the first ones it met: mostly the frequent ones.
KEPT_WORDS = 200_000
#: White space to Python, but characters with tokens of their own to the vocabulary.
SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"[\S{SEPARATORS}]+")
ROUND_SHIFT, TASK_SHIFT = 56, 32


class WordTokenizer:
    """Ids of whole texts from the ids of their words.

    The vocabulary drops white space and never joins characters across it, so that each word can be
    tokenized once and remembered. Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text. Their new words are tokenized together, which costs half as much as text by text."""
        split = [_WORD.findall(t) if any(s in t for s in SEPARATORS) else t.split() for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if new := list(set().union(*split) - self.known.keys()):
            for word, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[word] = pack(f"<{len(coded)}I", *coded.ids)
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")

    def forget(self) -> None:
        """Keeps a bounded part of the known words, for the tasks that follow in this process."""
        if len(self.known) > KEPT_WORDS:
            self.known = dict(islice(self.known.items(), KEPT_WORDS))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class OpenSequences:
    """A fixed number of open sequences, ordered by the room they have left."""

    def __init__(self, limit: int, capacity: int, first_id: int):
        self.limit, self.capacity, self.next_id = limit, capacity, first_id
        self.room: list[tuple[int, int]] = []
        self.held: dict[int, list[list]] = {}

    def place(self, pieces: list[list], length: int) -> list[list]:
        """Puts pieces that stay together where they fit best; gives the pieces of a sequence that closes."""
        closed: list[list] = []
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            room, number = self.room.pop(at)
        else:
            if len(self.room) >= self.limit:
                closed = self.held.pop(self.room.pop(0)[1])
            room, number, self.next_id = self.capacity, self.next_id, self.next_id + 1
            self.held[number] = []
        offset = self.capacity - room
        for piece in pieces:
            piece[5], piece[6] = number, offset
            offset += piece[2]
        self.held[number] += pieces
        if room == length:
            return closed + self.held.pop(number)
        insort(self.room, (room - length, number))
        return closed


def _batch(rows: list[list]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECE.types)], schema=PIECE)


def _still_open(space: OpenSequences, group: int) -> list[list]:
    """The pieces of the sequences that are open at the end of a task or a group, marked with its number."""
    pieces = [piece for held in space.held.values() for piece in held]
    for piece in pieces:
        piece[7] = group
    return pieces


def _pack_texts(path: str, end_id: int, capacity: int, limit: int) -> Callable:
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        tokenizer, end = _tokenizer(path), np.array([end_id], "<u4")
        space, rows = OpenSequences(limit, capacity, task << TASK_SHIFT), []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], tokenizer.encode_all([t or "" for t in batch["text"].to_pylist()])):
                ids = np.concatenate([ids, end])
                for start in range(0, len(ids), capacity):
                    part = ids[start:start + capacity]
                    rows += space.place([[doc_id.as_py(), start, len(part), zlib.crc32(part.tobytes()), len(ids),
                                          None, None, None]], len(part))
            if rows:
                yield _batch(rows)
                rows = []
        tokenizer.forget()
        if left := _still_open(space, task):
            yield _batch(left)
    return run


def _pack_leftovers(turn: int, capacity: int, limit: int, merged: int) -> Callable:
    """Packs single pieces anew, largest first, each group for itself.

    A group is the leftovers of ``merged`` groups or tasks of the turn before. A task may get any number of
    groups, one after the other; only the group's number counts, never the task's.
    """
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, space, rows = None, None, []
        for batch in batches:
            for piece in zip(*(batch[c].to_pylist() for c in PIECE.names)):
                if piece[7] // merged != group:
                    if space:
                        rows += _still_open(space, group)
                    group = piece[7] // merged
                    space = OpenSequences(limit, capacity, (turn << ROUND_SHIFT) + (group << TASK_SHIFT))
                rows += space.place([[*piece[:5], None, None, None]], piece[2])
            if rows:
                yield _batch(rows)
                rows = []
        if space and (left := _still_open(space, group)):
            yield _batch(left)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
                   open_sequences: int = 64, merged_tasks: int = 32, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies in a sequence.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the piece's ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset``. Each document ends with ``end_id``; NULL and
    empty texts are that id alone. Only documents longer than a sequence are cut, into full sequences and
    a rest. Equal documents are packed like any others.
    """
    work = WorkTables(docs.sparkSession, "packing")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    packed = work.keep(texts.mapInArrow(_pack_texts(tokenizer_file, end_id, capacity, open_sequences), PIECE_SQL),
                       "turn-0")
    closed, turn = packed.where(F.col("open_in").isNull()), 0
    while True:
        still_open = packed.where(F.col("open_in").isNotNull())
        tasks = still_open.agg(F.count_distinct("open_in").alias("n")).first()["n"]
        if tasks <= 1:
            return closed.unionAll(still_open).drop("open_in")
        turn += 1
        group = F.expr(f"open_in div {merged_tasks}")
        dealt = (still_open.repartition(-(-tasks // merged_tasks), group)
                 .sortWithinPartitions(group, F.desc("length"), "doc_id", "start"))
        packed = work.keep(dealt.mapInArrow(_pack_leftovers(turn, capacity, open_sequences, merged_tasks), PIECE_SQL),
                           f"turn-{turn}")
        closed = closed.unionAll(packed.where(F.col("open_in").isNull()))
