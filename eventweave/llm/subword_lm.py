"""Log-likelihood of whole texts under a subword lattice.

Every way to cut a word into pieces of an existing vocabulary is a path; a piece weighs its share of the
corpus's different words, with the vocabulary's own order as prior. A forward recursion in log space sums all paths, which
gives the marginal probability of the word. Words of the corpus are a path of their own, so that frequent
words keep their real frequency and the pieces spread what is left for new words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eventweave.llm.working import WorkTables

#: Stands for the end of a text; no word can be equal to it, as words have no white space.
END = b"\n"
PRIOR_PIECES = 32_000.0
COUNTED_WORDS = 300_000
_COUNTS = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("learned", pa.int64())])
_TEXT = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                   ("base_score", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.binary()))])


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes, a word's first one with a space before it; single bytes are always possible."""

    path: str
    numbers: dict[bytes, int]
    longest: int


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> tuple:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    numbers, size = {}, model.get_piece_size()
    for i in range(size):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            numbers.setdefault(model.id_to_piece(i).replace("▁", " ").encode(), i)
    return model, Vocabulary(path, numbers, max(map(len, numbers)))


def piece_weights(vocabulary: Vocabulary, counts: dict[int, int], ends: int) -> tuple[dict[bytes, float], float]:
    """Natural logarithm of the probability of each piece, and of any single byte outside the vocabulary.

    The prior is worth ``PRIOR_PIECES`` occurrences, dealt out by Zipf's law in the vocabulary's order.
    """
    order = sorted(vocabulary.numbers.items(), key=lambda x: x[1])
    scale = PRIOR_PIECES / sum(1 / (rank + 10) for rank in range(len(order)))
    raw = {piece: counts.get(number, 0) + scale / (rank + 10) for rank, (piece, number) in enumerate(order)}
    single = sum(n for i, n in counts.items() if i < 0) / 256 + 1
    total = math.log(sum(raw.values()) + 256 * single + ends)
    return {piece: math.log(n) - total for piece, n in raw.items()}, math.log(single) - total


def lattice_log_probability(word: bytes, weights: dict[bytes, float], single: float, longest: int) -> float:
    """Natural logarithm of the summed probability of all ways to cut a word into pieces."""
    text, get, exp = b" " + word, weights.get, math.exp
    forward = [0.0]
    for end in range(1, len(text) + 1):
        best = forward[end - 1] + single
        terms = [best]
        for start in range(max(0, end - longest), end):
            weight = get(text[start:end])
            if weight is not None:
                value = forward[start] + weight
                terms.append(value)
                if value > best:
                    best = value
        forward.append(best + math.log(sum([exp(t - best) for t in terms])) if len(terms) > 1 else best)
    return forward[-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of a task's texts: all, and those to learn from. Memory is bounded by partial counts."""
    every, learned = Counter(), Counter()

    def partial() -> pa.RecordBatch:
        rows = pa.record_batch([pa.array(every.keys(), pa.binary()), pa.array(every.values(), pa.int64()),
                                pa.array([learned[w] for w in every], pa.int64())], schema=_COUNTS)
        every.clear()
        learned.clear()
        return rows

    for batch in batches:
        for text, learn in zip(batch["text"].to_pylist(), batch["learn"].to_pylist()):
            words = tokens(text)
            every.update(words)
            if learn:
                learned.update(words)
            if len(every) > COUNTED_WORDS:
                yield partial()
    yield partial()


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end of the text."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _count_pieces(path: str) -> Callable:
    """Counts pieces once for each different word, as the lattice has to explain new words, not frequent ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = load_vocabulary(path)
        counts: Counter = Counter()
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            for pieces in model.encode(words, num_threads=1):
                counts.update(pieces)
        numbers = [-1 if model.is_byte(i) or model.is_unknown(i) else i for i in counts]
        yield pa.record_batch({"piece": pa.array(numbers, pa.int32()), "n": pa.array(counts.values(), pa.int64())})
    return run


def _lattice_scores(weights: dict[bytes, float], single: float, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lattice_log_probability(w, weights, single, longest) for w in batch["word"].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "lattice"])
    return run


def _sum_texts(frequent: dict[bytes, tuple[bool, float, float]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = frequent.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = tokens(text.as_py())
                found = list(map(get, words))
                rare = [w for w, f in zip(words, found) if f is None]
                known = [f for f in found if f]
                rows.append((doc_id, len(words), sum([f[0] for f in known]), math.fsum([f[1] for f in known]),
                             math.fsum([f[2] for f in known]), rare))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _TEXT.types)], schema=_TEXT)
    return run


def score_texts(docs: DataFrame, learn: Column, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                frequent_words: int = 150_000) -> DataFrame:
    """One row per document: its log10 probability under the lattice, and under plain word counts.

    Columns: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``. Counts come
    from the documents for which ``learn`` is true. NULL texts are empty texts, which are only an end.
    The ``frequent_words`` most frequent words (of up to 40 bytes, so of bounded size) are sent to all
    tasks; occurrences of the others are joined with the table of words, where none is frequent.
    """
    spark, work = docs.sparkSession, WorkTables(docs.sparkSession, "subword-lm")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    words = work.keep(texts.mapInArrow(_count_words, "word binary, n long, learned long").groupBy("word")
                      .agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")), "counts")
    is_end = F.col("word") == F.lit(END)
    totals = words.where(F.col("learned") > 0).agg(
        F.sum("learned").alias("tokens"), F.count("*").alias("distinct"),
        F.sum(F.when(is_end, F.col("learned"))).alias("ends")).first()
    n_train, n_distinct, ends = (totals[c] or 0 for c in ("tokens", "distinct", "ends"))
    _, vocabulary = load_vocabulary(vocabulary_file)
    pieces = {r["piece"]: r["n"] for r in words.where((F.col("learned") > 0) & ~is_end)
              .mapInArrow(_count_pieces(vocabulary_file), "piece int, n long").groupBy("piece")
              .agg(F.sum("n").alias("n")).collect()}
    weights, single = piece_weights(vocabulary, pieces, ends + 1)
    base = F.log10((F.col("learned") + 1) / (n_train + n_distinct + 1.0))
    # Words of the corpus keep their counts; the lattice shares out as much as there are different words.
    mixed = F.log10((F.col("learned") + n_distinct * F.exp("lattice")) / (n_train + n_distinct))
    lattice = F.when(F.lit(n_distinct == 0), F.col("lattice") / math.log(10)).otherwise(
        F.when(F.exp("lattice") > 0, mixed).when(F.col("learned") > 0, F.log10(F.col("learned") / (n_train + n_distinct)))
        .otherwise(F.col("lattice") / math.log(10) + F.log10(F.lit(n_distinct / max(1, n_train + n_distinct)))))
    end_score = math.log10((ends + 1) / (n_train + n_distinct + 1))
    scored = work.keep(
        words.mapInArrow(_lattice_scores(weights, single, vocabulary.longest),
                         "word binary, n long, learned long, lattice double")
        .select("word", "n", (F.col("learned") > 0).alias("known"), base.alias("base"),
                F.when(is_end, end_score).otherwise(lattice).alias("mixed")), "words")
    short = scored.where((F.length("word") <= 40))
    by_count = short.groupBy("n").count().orderBy(F.desc("n")).limit(frequent_words).collect()
    least, taken = math.inf, 0
    for row in by_count:
        taken += row["count"]
        if taken > frequent_words:
            break
        least = row["n"]
    is_frequent = (F.length("word") <= 40) & (F.col("n") >= F.lit(float(least)))
    frequent = spark.sparkContext.broadcast({bytes(r["word"]): (r["known"], r["base"], r["mixed"])
                                             for r in scored.where(is_frequent).toLocalIterator()})
    sums = (texts.select("doc_id", "text").mapInArrow(
        _sum_texts(frequent), "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()))
    sums = work.keep(sums, "sums")
    rare = (sums.select("row", F.explode("rare").alias("word")).join(scored.where(~is_frequent), "word")
            .groupBy("row").agg(F.sum(F.col("known").cast("long")).alias("more_known"), F.sum("base").alias("more_base"),
                                F.sum("mixed").alias("more")))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return sums.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known").alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        plus("base_score", "more_base").alias("base_score"), plus("score", "more").alias("score"))
