"""Toxicity scores of texts whose words may be disguised.

A disguised word is the output of a noisy channel: letters replaced by look-alike signs, signs put in
between, letters repeated, letters spaced out. All readings of such a word form a lattice; the Viterbi
path under a character trigram model restores it. The restored words are then looked up in a lexicon of
words that labelled toxic texts use more than others, and a logistic function turns their weights into a
score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import cached_property
from string import ascii_lowercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventweave.llm.working import WorkTables

#: Letters that a sign can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g", "@": "a",
               "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou"}
PUNCTUATION = ".,;:!?\"'()[]{}<>-_*&%$#|~/\\"
REPLACED, INSERTED, REPEATED, SPLIT = 1.0, 2.5, 0.5, 3.0
#: A longer word, repeats aside, is an address or a key.
LONGEST_DISGUISED = 24
KNOWN_WORDS = 50_000
_SPACED = re.compile(r"(?<!\S)\S(?:[ \t]+\S){3,}(?!\S)")
_REPEATS = re.compile(r"(.)\1+")


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Word weights, character trigram costs and the logistic curve; all learned, all bounded in size."""

    weights: dict[str, float]
    trigrams: dict[str, float]
    rare_trigram: float
    offset: float = -2.0
    slope: float = 1.0
    judged: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"judged": {}}

    @cached_property
    def squeezed(self) -> frozenset[str]:
        """The lexicon's words without repeated letters."""
        return frozenset(map(_squeeze, self.weights))


def _squeeze(word: str) -> str:
    return _REPEATS.sub(r"\1", word)


def _has_reading(core: str, bare: str) -> bool:
    """Whether a word of few letters can be read as letters throughout, and is no plain number."""
    return (all(c.isalpha() or c in LOOK_ALIKES or c in PUNCTUATION for c in core)
            and any(c.isalpha() or c in LOOK_ALIKES and not c.isdigit() for c in bare))


def restore(written: str, model: ToxicityModel) -> list[str]:
    """The words that most likely stand behind one disguised word or a run of spaced-out letters.

    A path through the lattice ends in two letters; of all paths that end alike only the cheapest goes on.
    """
    cost = model.trigrams.get
    paths = {"  ": (0.0, "")}
    before = ""
    for sign in written:
        readings = [(sign, 0.0)] if sign.isalpha() else [(c, REPLACED) for c in LOOK_ALIKES.get(sign, "")]
        dropped = REPEATED if sign == before else None if sign.isalpha() else 0.0 if sign.isspace() else INSERTED
        if sign.isspace():
            readings.append((" ", SPLIT))
        onward: dict[str, tuple[float, str]] = {}
        for ending, (spent, text) in paths.items():
            steps = [(ending[1] + c, spent + more + cost(ending + c, model.rare_trigram), text + c)
                     for c, more in readings if c != " " or ending[1] != " "]
            if dropped is not None:
                steps.append((ending, spent + dropped, text))
            for key, total, result in steps:
                if key not in onward or total < onward[key][0]:
                    onward[key] = (total, result)
        paths, before = onward, sign
    end = {k: v + cost(k + " ", model.rare_trigram) for k, (v, _) in paths.items()}
    return paths[min(end, key=end.get)][1].split()


def _judge(word: str, model: ToxicityModel) -> tuple[str, ...]:
    """The lexicon's words behind one written word."""
    core, bare = word.strip(".,;:!?\"'()"), word.strip(PUNCTUATION)
    if bare.isalpha():
        if bare in model.weights:
            return (bare,)
        # More than two signs at the edges are decoration, fewer can be letters.
        if core == bare or len(core) > len(bare) + 2:
            if _squeeze(bare) not in model.squeezed:
                return ()
            core = bare
    if len(core) > LONGEST_DISGUISED:
        core = _REPEATS.sub(r"\1\1", core)
    if len(core) > LONGEST_DISGUISED or 3 * sum(map(str.isalpha, core)) < len(core) and not _has_reading(core, bare):
        return ()
    return tuple(w for w in restore(core, model) if w in model.weights)


def toxic_words(text: str | None, model: ToxicityModel) -> set[str]:
    """The lexicon's words that a whole text contains, disguised or not."""
    folded = (text or "").lower()
    words = set(folded.split())
    found = {w for w in words if w in model.weights}
    judged = model.judged
    if len(judged) > KNOWN_WORDS:
        judged.clear()
    for word in words:
        if word.isalpha() and (word in model.weights or _squeeze(word) not in model.squeezed):
            continue
        if word not in judged:
            judged[word] = _judge(word, model)
        found.update(judged[word])
    if sum(len(w) == 1 for w in words) > 2:
        for run in _SPACED.findall(folded):
            found.update(w for w in restore(run, model) if w in model.weights)
    return found


def _weight(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([sum(map(model.weights.get, toxic_words(t, model))) for t in texts], dtype=float)

    return weigh(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1; NULL and empty texts score as texts without a toxic word."""
    return 1 / (1 + F.exp(-(F.lit(model.offset) + F.lit(model.slope) * _weight(text, model))))


def _trigram_costs(words: DataFrame, weights: dict[str, float]) -> tuple[dict[str, float], float]:
    """Costs of letter trigrams, counted over all of ``words`` (``word``, ``all``).

    Readings only differ in letters that a sign can stand for, and only the lexicon's words matter. So trigrams with
    letters beyond these and a to z stay out, which bounds the model whatever scripts the texts are written in.
    """
    letters = "".join(sorted({*ascii_lowercase, *"".join(LOOK_ALIKES.values()), *"".join(weights)}))
    padded = words.select("all", F.concat(F.lit("  "), "word", F.lit(" ")).alias("padded"))
    counted = (padded.select("all", "padded", F.explode(F.sequence(F.lit(1), F.length("padded") - 2)).alias("at"))
               .groupBy(F.substr("padded", "at", F.lit(3)).alias("triple")).agg(F.sum("all").alias("times"))
               .withColumn("after_pair", F.sum("times").over(Window.partitionBy(F.substring("triple", 1, 2))))
               .where(F.col("triple").rlike(f"^[ {letters}]+$")).collect())
    triples = {r["triple"]: float(r["times"]) for r in counted}
    pairs = {r["triple"][:2]: float(r["after_pair"]) for r in counted}
    # The model of letters has to know the lexicon's words well, though ordinary text seldom has them.
    boost = 0.2 * (words.agg(F.sum("all")).first()[0] or 0) / max(1, len(weights))
    for word in weights:
        padded = f"  {word} "
        for i in range(len(word) + 1):
            triples[padded[i:i + 3]] = triples.get(padded[i:i + 3], 0) + boost
            pairs[padded[i:i + 2]] = pairs.get(padded[i:i + 2], 0) + boost
    return {t: -math.log((n + 0.1) / (pairs[t[:2]] + 3)) for t, n in triples.items()}, 8.0


def _logistic(points: DataFrame) -> tuple[float, float]:
    """Offset and slope for ``points`` (``x``, ``label``, ``times``) by Newton steps, each one pass of sums.

    A little shrinkage makes separable points converge.
    """
    beta = np.zeros(2)
    for _ in range(50):
        x, n = F.col("x"), F.col("times")
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), float(beta[0]) + float(beta[1]) * x))))
        error, spread = n * (F.col("label") - p), n * p * (1 - p)
        e, ex, s, sx, sxx = points.agg(*map(F.sum, (error, error * x, spread, spread * x, spread * x * x))).first()
        hessian = np.array([[s, sx], [sx, sxx]]) + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, np.array([e, ex]) - 0.01 * beta)
        beta += step
        if abs(step).max() < 1e-6:
            break
    # Sums of the same numbers differ in their last digits from run to run.
    return round(float(beta[0]), 6), round(max(0.0, float(beta[1])), 6)


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   lexicon_size: int = 300) -> ToxicityModel:
    """Fits the model on all labelled rows; Spark counts, and only the model reaches the driver.

    Rows without a label are ignored; equal texts count once. A word enters the lexicon when it is in at least
    5 toxic texts and at least five times as frequent there as in others, beyond what chance gives
    (log-likelihood ratio over 25). Without toxic rows every text scores low.
    """
    work = WorkTables(labelled.sparkSession, "toxicity")
    texts = work.keep(labelled.where(F.col(label_col).isNotNull())
                      .select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                              (F.col(label_col) > 0).cast("int").alias("label"))
                      .groupBy("text").agg(F.max("label").alias("label")), "texts")
    totals = texts.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = totals["toxic"] or 0, (totals["all"] or 0) - (totals["toxic"] or 0)
    if not toxic or not clean:
        return ToxicityModel({}, {}, 8.0)
    letters_only = F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", "")
    counts = work.keep(texts.select("label", F.explode(F.array_distinct(F.split(letters_only, r"\s+"))).alias("word"))
                       .where((F.length("word") > 0) & (F.length("word") <= LONGEST_DISGUISED))
                       .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")), "words")
    share = toxic / (toxic + clean)
    a, n = F.col("toxic").cast("double"), F.col("all").cast("double")
    part = lambda k, p: F.when(k > 0, k * F.log(k / (n * p))).otherwise(0.0)
    strength = 2 * (part(a, share) + part(n - a, 1 - share))
    weight = F.log((a + 0.1) / (toxic + 0.2)) - F.log((n - a + 0.1) / (clean + 0.2))
    chosen = (counts.withColumn("weight", weight).withColumn("strength", strength)
              .where((a >= 5) & (F.col("weight") > math.log(5)) & (F.col("strength") > 25))
              .orderBy(F.desc("strength"), "word").limit(lexicon_size).collect())
    weights = {r["word"]: r["weight"] for r in chosen}
    if not weights:
        return ToxicityModel({}, {}, 8.0)
    trigrams, rare = _trigram_costs(counts, weights)
    weighed = texts.select(_weight(F.col("text"), ToxicityModel(weights, trigrams, rare)).alias("x"), "label")
    points = work.keep(weighed.groupBy("x", "label").agg(F.count("*").alias("times")), "points")
    return ToxicityModel(weights, trigrams, rare, *_logistic(points))
