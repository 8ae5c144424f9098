"""Spelling variants: words that differ from a far more frequent one by a single letter.

The vocabulary is kept as a minimised acceptor, a graph whose paths spell its words and whose states are
shared by all beginnings that can end alike. Composed with a transducer that makes exactly one edit, and
with the acceptor again, it accepts the pairs of words that are one edit apart.

Two such words agree in their first or in their last half. The composition is therefore cut by its initial
states, the halves already read: each half's words form a small machine of their own, and Spark deals the
halves out. Where the last halves agree, the words are read backwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from eventweave.llm.workers import frugal
from eventweave.llm.working import WorkTables

LETTERS = "A-Za-zÀ-ÿ"
#: Halves are gathered to this many words before their machines are built and run together.
WORDS_AT_ONCE = 20_000
PATHS_AT_ONCE = 1 << 20
FOUND = pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()), ("best_n", pa.int64()),
                   ("best", pa.string())])
FOUND_SQL = "word string, n long, n_near long, best_n long, best string"


def words_of(docs: DataFrame, min_length: int = 7, text_col: str = "text") -> DataFrame:
    """One row per word of ``min_length`` letters or more, beside the columns of its document.

    A word is a run of Latin letters with nothing but other characters around it; A to Z become lower case.
    NULL and empty texts have no words. The column ``word`` replaces one of that name.
    """
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"([{LETTERS}]{{{min_length},}})"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (docs.withColumn("word", F.explode(runs)).drop(*({text_col} - {"word"}))
            .withColumn("word", F.translate("word", upper, upper.lower())))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, so that sums of them identify sets."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Acceptor:
    """The minimised acceptor of several sorted word lists, each with an initial state of its own.

    Words are numbered by their place in the lists. An arc says how many words of its state come before
    those that go on through it, so that a path gives the number of the word that it spells.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray, lists: np.ndarray):
        """``letters``: a row of letter numbers from 1 for each word, filled up with 0."""
        rows, width = letters.shape
        apart = np.ones((rows, width + 1), bool)
        apart[1:, :width] = letters[1:] != letters[:-1]
        shared = apart.argmax(axis=1)  # letters in common with the word before
        shared[np.flatnonzero(np.diff(lists, prepend=-1))] = -1
        depth = np.arange(width + 1)
        new = (depth > shared[:, None]) & (depth <= lengths[:, None])
        numbers = np.cumsum(new).reshape(new.shape) - 1
        at = np.maximum.accumulate(np.where(new, numbers, 0), axis=0)
        row, level = np.nonzero(new)
        final = level == lengths[row]
        parent = np.where(level > 0, at[row, level - 1], -1)
        letter = np.where(level > 0, letters[row, level - 1], 0)
        sign = np.zeros(len(row), np.uint64)
        onward = np.zeros(len(row), np.uint64)
        for d in range(width, -1, -1):
            here = np.flatnonzero(level == d)
            sign[here] = _mix(onward[here] + final[here] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
            if d and len(here):
                starts = np.flatnonzero(np.diff(parent[here], prepend=-1))
                arcs = _mix(sign[here] * np.uint64(0xD6E8FEB86659FD93) + letter[here].astype(np.uint64))
                onward[parent[here[starts]]] = np.add.reduceat(arcs, starts)
        _, first, state = np.unique(sign, return_index=True, return_inverse=True)
        self.final = final[first]
        chosen = np.zeros(len(row), bool)
        chosen[first] = True
        arc = np.flatnonzero((parent >= 0) & chosen[parent])
        arc = arc[np.lexsort((letter[arc], state[parent[arc]]))]
        source = state[parent[arc]]
        self.letter, self.target, self.before = letter[arc], state[arc], row[arc] - row[parent[arc]]
        self.arcs = np.bincount(source, minlength=len(first))
        self.first_arc = np.cumsum(self.arcs) - self.arcs
        self.arc_at = np.full((len(first), int(letters.max(initial=0)) + 1), -1, np.int32)
        self.arc_at[source, self.letter] = np.arange(len(arc))
        roots = np.flatnonzero(level == 0)
        self.initial = dict(zip(lists[row[roots]].tolist(), zip(state[roots].tolist(), row[roots].tolist())))

    def leave(self, states: np.ndarray, skip: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
        """All arcs of some states, without the first ``skip``: the place of each arc's state, and the arc."""
        count = self.arcs[states] - skip
        place = np.repeat(np.arange(len(states)), count)
        arc = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
        return place, arc + (self.first_arc[states] + skip)[place]


def _in_parts(paths: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(paths[0]), PATHS_AT_ONCE):
        yield tuple(p[start:start + PATHS_AT_ONCE] for p in paths)


def _read_alike(machine: Acceptor, paths: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """One step of both words with the same letter. Paths are two states, two word numbers and a barred letter."""
    one, two, i, j, barred = paths
    place, arc = machine.leave(one)
    other = machine.arc_at[two[place], machine.letter[arc]]
    both = np.flatnonzero((other >= 0) & (machine.letter[arc] != barred[place]))
    place, arc, other = place[both], arc[both], other[both]
    return (machine.target[arc], machine.target[other], i[place] + machine.before[arc], j[place] + machine.before[other],
            np.zeros(len(place), np.int64))


def _after_edit(machine: Acceptor, edited: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of words that go on alike to their ends."""
    for paths in _in_parts(edited):
        while len(paths[0]):
            ends = machine.final[paths[0]] & machine.final[paths[1]]
            yield paths[2][ends], paths[3][ends]
            paths = _read_alike(machine, paths)


def one_edit_pairs(machine: Acceptor, same: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that are one edit apart, each pair once.

    ``same`` are the initial states (with their first word's number) of words that are paired with each
    other by a replaced letter; ``longer`` are pairs of initial states, the second of words with a letter more.
    """
    found = [(np.zeros(0, np.int64),) * 2]
    state, number = same.T
    while len(state):
        place, arc = machine.leave(state)
        rank = arc - machine.first_arc[state[place]]
        again, other = machine.leave(state[place], rank + 1)
        base = number[place][again]
        found += _after_edit(machine, (machine.target[arc][again], machine.target[other], base + machine.before[arc][again],
                                       base + machine.before[other], np.zeros(len(again), np.int64)))
        state, number = machine.target[arc], number[place] + machine.before[arc]
    paths = (*longer.T, np.zeros(len(longer), np.int64))
    while len(paths[0]):
        one, two, i, j, _ = paths
        place, arc = machine.leave(two)
        # The letter that was put in is the first difference, so the shorter word cannot go on with it.
        found += _after_edit(machine, (one[place], machine.target[arc], i[place], j[place] + machine.before[arc],
                                       machine.letter[arc].astype(np.int64)))
        paths = _read_alike(machine, paths)
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_words(rows: pa.Table) -> pa.RecordBatch:
    """Near words among the words of some halves, sorted by half, length and what is left to read."""
    half = rows["half"].combine_chunks().dictionary_encode().indices.to_numpy()
    longer, rest = rows["longer"].to_numpy(), rows["rest"].to_pylist()
    lengths = np.array([len(r) for r in rest])
    letters = np.zeros((len(rest), int(lengths.max()) if len(rest) else 0), np.int32)
    codes = np.frombuffer("".join(rest).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.unique(codes, return_inverse=True)[1] + 1
    machine = Acceptor(letters, lengths, 2 * half + longer)
    starts = machine.initial
    same = np.array([at for key, at in starts.items() if key % 2 == 0], np.int64).reshape(-1, 2)
    both = np.array([(at[0], starts[key + 1][0], at[1], starts[key + 1][1]) for key, at in starts.items()
                     if key % 2 == 0 and key + 1 in starts], np.int64).reshape(-1, 4)
    i, j = one_edit_pairs(machine, same, both)
    # Words that also agree in their first halves are found there.
    backwards = rows["backwards"].to_numpy()
    twice = backwards[i] & (lengths[i] < lengths[j])
    at = np.flatnonzero(twice)
    twice[at] = (letters[j[at], 1:] == letters[i[at], :-1]).all(axis=1)
    i, j = i[~twice], j[~twice]
    order = pc.sort_indices(rows, [("n", "descending"), ("word", "ascending")]).to_numpy().astype(np.int64)
    merit = np.empty(len(order), np.int64)
    merit[order] = np.arange(len(order))
    best = np.full(len(order), len(order))
    np.minimum.at(best, i, merit[j])
    np.minimum.at(best, j, merit[i])
    near = np.bincount(i, minlength=len(order)) + np.bincount(j, minlength=len(order))
    chosen = pa.array(np.append(order, 0)[best], mask=near == 0)
    return pa.record_batch([rows["word"].combine_chunks(), rows["n"].combine_chunks(), pa.array(near),
                            rows["n"].combine_chunks().take(chosen), rows["word"].combine_chunks().take(chosen)], schema=FOUND)


@frugal
def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size > WORDS_AT_ONCE:
            rows = pa.Table.from_batches(held)
            last = pc.index(rows["half"], rows["half"][-1]).as_py()  # the last half may go on in the next batch
            if last:
                yield _near_words(rows[:last])
                held, size = rows[last:].to_batches(), len(rows) - last
    if size:
        yield _near_words(pa.Table.from_batches(held))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, the number of words one edit away (``n_near``) and the most frequent of them (``best``, ``best_n``).

    Takes a table of different words with their counts. Of equally frequent near words the first in the order of
    code points is the best.
    """
    size = F.length("word")
    halves = []
    for longer in (False, True):  # the length of a pair's shorter word says where both are halved
        shorter = size - int(longer)
        front = F.ceil(shorter / 2).cast("int")
        back = shorter - front
        for backwards, half, rest in (
                (False, F.substr("word", F.lit(1), front), F.substr("word", front + 1, size)),
                (True, F.right("word", back), F.reverse(F.substr("word", F.lit(1), size - back)))):
            halves.append(F.struct(F.concat_ws(" ", F.lit("<" if backwards else ">"), shorter, half).alias("half"),
                                   F.lit(longer).alias("longer"), F.lit(backwards).alias("backwards"), rest.alias("rest")))
    dealt = (vocabulary.select("word", F.col("n").cast("long").alias("n"), F.inline(F.array(*halves)))
             .repartition("half").sortWithinPartitions("half", "longer", "rest"))
    return (dealt.mapInArrow(_compose, FOUND_SQL).groupBy("word")
            .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
                 F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("n"), "best"))).alias("best"))
            .select("word", "n", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.best").alias("best")))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The vocabulary of a table of written words (column ``word``), each word with its usual form.

    Columns: ``word``; ``form``, its most frequent near word if that occurs at least ``ratio`` times as often,
    else NULL; ``root``, the last form when forms are followed on, the word itself without one; ``n``, how
    often the word occurs; ``n_near``, how many words are one edit away; ``form_n``, how often the form occurs.
    Words shorter than ``min_length`` code points or seen fewer than ``min_count`` times are no part of the
    vocabulary; NULL is no word.
    """
    work = WorkTables(words.sparkSession, "spelling")
    vocabulary = (words.where(F.length("word") >= max(2, min_length)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= min_count))
    usual = F.col("best_n") >= ratio * F.col("n")
    formed = work.keep(near_words(vocabulary).select("word", F.when(usual, F.col("best")).alias("form"), "n", "n_near",
                                                     F.when(usual, F.col("best_n")).alias("form_n")), "forms")
    most = formed.agg(F.max("n")).first()[0] or 1
    # A form is at least ``ratio`` times as frequent, so chains are short; each turn doubles the steps taken.
    links = formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for turn in range(math.ceil(math.log2(max(2, math.log(most, max(2, ratio)) + 1)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = work.keep(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                          f"roots-{turn}")
    return (formed.join(links, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
