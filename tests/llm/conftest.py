from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a table of documents from texts; ids count from 0 unless a pair gives one."""
    def build(texts, lang=None, extra=""):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        langs = lang or ["en"] * len(rows)
        return spark.createDataFrame([(i, t, l, None, None) for (i, t), l in zip(rows, langs)], DOCUMENT).repartition(3)
    return build


@pytest.fixture
def odd_texts():
    """Texts that operators must bear: none, empty, blank, one word, very long, repeated, other scripts."""
    return [None, "", " \n\t", "word", "word", "of " * 30_000, "x" * 200_000, "漢字 文書", "\U0001f600 café",
            "one two three four five six", "one two three four five six"]
