"""The conversation trie and spelling variants against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventweave.llm import prefix_trie as tries
from eventweave.llm import spelling
from eventweave.llm.prefix_trie import ordered_turns, prefix_trie
from eventweave.llm.spelling import spelling_variants, words_of

TURN = "conv_id long, turn long, role string, text string"


def nodes_by_brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(number)
    out = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                 sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture
def conversations():
    """Made-up conversations: many shared beginnings, one very long, odd turns and gaps in the numbers."""
    draw = random.Random(4)
    out = {}
    for number in range(60):
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["yes", "no", "", "été"])) for _ in range(draw.randint(1, 6))]
        out[number * 3] = turns
    out[7] = [("user", "again")] * 70
    out[8] = [("user", "again")] * 69 + [("user", "stop")]
    return out


def test_trie_matches_brute_force(spark, conversations, monkeypatch):
    monkeypatch.setattr(tries, "STRETCH", 16)
    monkeypatch.setattr(tries, "IDS_AT_ONCE", 3)
    rows = [(number, 2 * i if i else None, role, text or None) for number, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, TURN).withColumn("position", F.lit("clashes")).withColumn("size", F.lit(1)).repartition(3)
    got = [tuple(r) for r in prefix_trie(ordered_turns(table)).collect()]
    assert len(got) == len(set(got)) and set(got) == nodes_by_brute_force(conversations)


def test_trie_of_nothing_and_of_conversations_without_turns(spark):
    turns = spark.createDataFrame([(5, 0, None, None), (6, 0, None, None)], "conv_id long, position long, role string, text string")
    assert {tuple(r) for r in prefix_trie(turns).collect()} == nodes_by_brute_force({5: [], 6: []})
    assert prefix_trie(turns.where("false")).isEmpty()


def variants_by_brute_force(written: list[str], ratio: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(written).items() if len(w) >= 5 and n >= 2}

    def apart(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    near = {w: [v for v in counts if apart(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 40)
    draw = random.Random(8)
    written = []
    for _ in range(500):  # few letters, so that many words are near each other
        word = "".join(draw.choices("abé", k=draw.randint(4, 8)))
        written += [word] * int(draw.paretovariate(0.6))
    written = [w for w, n in Counter(written).items() for _ in range(min(n, 500))]
    rows = [(w, 0) for w in written] + [(None, 0), ("", 0)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long").repartition(5), min_length=5, ratio=3)
    rows = [tuple(r) for r in got.collect()]
    expected = variants_by_brute_force(written, 3)
    assert set(rows) == expected and len(rows) == len(expected)
    assert any(r[1] and r[1] != r[2] for r in rows)  # some forms have forms of their own


def test_words_of_odd_texts(documents, odd_texts):
    texts = [*odd_texts, "Straße ÉTÉétés x2 Wörterbuch-WORTES don't"]
    got = words_of(documents(texts).withColumn("word", F.lit(1)), min_length=6).where(f"doc_id = {len(odd_texts)}")
    assert [r["word"] for r in got.collect()] == ["straße", "ÉtÉétés", "wörterbuch", "wortes"]
    assert spelling_variants(words_of(documents(odd_texts))).count() == 0
    assert spelling_variants(words_of(documents(odd_texts)).where("false")).isEmpty()
