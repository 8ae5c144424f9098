"""Memory of JSON readers: few texts at a time are Python objects."""

from __future__ import annotations

import pyarrow as pa

from eventweave.functions import json as reader


def test_texts_become_arrow_values_in_parts(monkeypatch):
    built, array = [], pa.array
    monkeypatch.setattr(reader, "PART_CHARACTERS", 10)
    monkeypatch.setattr(reader.pa, "array", lambda values, kind: built.append(len(values)) or array(values, kind))
    texts = array(["aaaa", None, "bbbbbb", "c", "dddddddddddd", "e"])
    assert reader._in_parts(texts, lambda t: t and [t], pa.list_(pa.string())).to_pylist() == [
        t and [t] for t in texts.to_pylist()]
    assert built == [3, 2, 1]
    assert reader._in_parts(texts[:0], str, pa.string()).to_pylist() == []
