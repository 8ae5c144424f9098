"""Text quality by attention over passages.

A document is a bag of passages of which only some may show what it is worth: boilerplate after a good start,
or one clean paragraph among noise. Every passage is encoded by itself; a gate learned from the labels of whole
documents says how much each one counts, and the weighted sum of their codes gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from eventweave.llm.samples import draw

PASSAGE_BYTES = 1024
BUCKETS = 1024
PASSAGES_AT_ONCE = 1024
#: Shares of these kinds of bytes are features: blanks, line breaks, digits, lower case, upper case, other signs, non-ASCII.
KINDS = ["\t ", "\n\r", "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_KIND = np.full(256, len(KINDS), np.int64)
_KIND[128:] = len(KINDS) + 1
for _number, _signs in enumerate(KINDS):
    _KIND[list(_signs.encode())] = _number
N_FEATURES = BUCKETS + len(KINDS) + 2 + 3


def passage_features(data: bytes) -> np.ndarray:
    """A row for each passage of a piece of text whose length is a multiple of a passage, its end aside.

    Features are root frequencies of runs of three bytes, hashed, the shares of the kinds of bytes, how many
    different runs there are, how much the most frequent ones make up, and the length.
    """
    signs = np.frombuffer(data or b" ", np.uint8).astype(np.int64)
    count = -(-len(signs) // PASSAGE_BYTES)
    passage = np.arange(len(signs)) // PASSAGE_BYTES
    size = np.bincount(passage, minlength=count)[:, None]
    runs = signs.copy()
    runs[1:] += signs[:-1] << 8
    runs[2:] += signs[:-2] << 16
    bucket = (runs * 0x9E3779B1 & 0xFFFFFFFF) * BUCKETS >> 32
    shares = np.bincount(passage * BUCKETS + bucket, minlength=count * BUCKETS).reshape(count, BUCKETS) / size
    kinds = np.bincount(passage * (len(KINDS) + 2) + _KIND[signs], minlength=count * (len(KINDS) + 2)).reshape(count, -1) / size
    extra = [(shares > 0).sum(axis=1, keepdims=True) / np.minimum(size, BUCKETS), np.sqrt((shares ** 2).sum(axis=1, keepdims=True)),
             np.log2(size) / 10]
    return np.hstack([np.sqrt(shares), kinds, *extra]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The passage encoder, the attention gate and the classifier; without ``parts`` every text scores ``prior``."""

    parts: dict[str, np.ndarray] | None
    prior: float = 0.5

    def encode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code and attention, before it is shared out, of each passage."""
        codes = np.tanh(features @ self.parts["encoder"] + self.parts["shift"])
        gate = np.tanh(codes @ self.parts["signal"]) * _sigmoid(codes @ self.parts["gate"])
        return codes, gate @ self.parts["weight"]

    def score(self, text: str | None) -> float:
        if self.parts is None:
            return self.prior
        data, step = (text or "").encode("utf-8", "surrogatepass"), PASSAGES_AT_ONCE * PASSAGE_BYTES
        parts = [self.encode(passage_features(data[at:at + step])) for at in range(0, len(data) or 1, step)]
        codes, attention = (np.concatenate(p) for p in zip(*parts))
        attention = np.exp(attention - attention.max())
        return float(_sigmoid((attention @ codes / attention.sum()) @ self.parts["classifier"] + self.parts["offset"])[0])


def _gradients(parts: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the logistic loss for documents whose passages start at the rows ``starts`` of ``x``."""
    document = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    codes = np.tanh(x @ parts["encoder"] + parts["shift"])
    signal, gate = np.tanh(codes @ parts["signal"]), _sigmoid(codes @ parts["gate"])
    raw = signal * gate @ parts["weight"]
    share = np.exp(raw - np.maximum.reduceat(raw, starts)[document])
    share /= np.add.reduceat(share, starts)[document]
    bag = np.add.reduceat(share[:, None] * codes, starts)
    error = (_sigmoid(bag @ parts["classifier"] + parts["offset"]) - y) / len(y)
    to_bag = (error[:, None] * parts["classifier"])[document]
    to_share = (to_bag * codes).sum(axis=1)
    to_raw = share * (to_share - np.add.reduceat(share * to_share, starts)[document])
    to_gated = to_raw[:, None] * parts["weight"]
    to_signal, to_gate = to_gated * gate * (1 - signal ** 2), to_gated * signal * gate * (1 - gate)
    to_codes = (share[:, None] * to_bag + to_signal @ parts["signal"].T + to_gate @ parts["gate"].T) * (1 - codes ** 2)
    return {"encoder": x.T @ to_codes, "shift": to_codes.sum(axis=0), "signal": codes.T @ to_signal, "gate": codes.T @ to_gate,
            "weight": (signal * gate).T @ to_raw, "classifier": bag.T @ error, "offset": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, codes: int = 32, gates: int = 16, epochs: int = 12, batch: int = 32,
        rate: float = 0.003, decay: float = 1e-4) -> dict[str, np.ndarray]:
    """Trains encoder, attention and classifier together on the passages and labels of some documents."""
    random = np.random.default_rng(7)
    shapes = {"encoder": (bags[0].shape[1], codes), "shift": (codes,), "signal": (codes, gates), "gate": (codes, gates),
              "weight": (gates,), "classifier": (codes,), "offset": (1,)}
    parts = {k: (random.normal(size=s) / np.sqrt(s[0]) * (k not in ("shift", "offset"))).astype(np.float32) for k, s in shapes.items()}
    mean = {k: np.zeros_like(p) for k, p in parts.items()}
    spread, step = {k: np.zeros_like(p) for k, p in parts.items()}, 0
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            sizes = np.array([len(bags[i]) for i in chosen])
            x = np.concatenate([bags[i] for i in chosen]).astype(np.float32)
            slopes, step = _gradients(parts, x, np.cumsum(sizes) - sizes, labels[chosen]), step + 1
            for k, slope in slopes.items():
                slope = slope + decay * parts[k]
                mean[k] += 0.1 * (slope - mean[k])
                spread[k] += 0.001 * (slope ** 2 - spread[k])
                parts[k] = (parts[k] - rate * (mean[k] / (1 - 0.9 ** step))
                            / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return parts


def learn_quality(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  max_rows: int = 4000, max_passages: int = 32) -> QualityModel:
    """Fits the model on at most ``max_rows`` labelled rows, drawn by a hash of the id.

    Of longer documents of this sample, ``max_passages`` passages spread evenly over the whole text are learned
    from. Rows without a label are ignored. Without both labels every text scores as the labels say on average,
    0.5 without any.
    """
    @F.udf("binary")
    def passages(text):
        data = (text or "").encode("utf-8", "surrogatepass")
        count = max(1, -(-len(data) // PASSAGE_BYTES))
        picked = np.unique(np.linspace(0, count - 1, min(count, max_passages)).astype(int))
        rows = [passage_features(data[i * PASSAGE_BYTES:(i + 1) * PASSAGE_BYTES]) for i in picked]
        return np.concatenate(rows).astype(np.float16).tobytes()

    rows = labelled.where(F.col(label_col).isNotNull())
    ids = (rows.select(F.col(id_col).alias("id"), draw(F.col(id_col), 11).alias("draw")).distinct()
           .orderBy("draw", "id").limit(max_rows))
    # Drawn by id first, so that only the sample's texts move; repeated ids may bring as many rows again.
    drawn = rows.join(F.broadcast(ids), rows[id_col] == ids["id"], "left_semi").limit(2 * max_rows)
    sample = (drawn.select(draw(F.col(id_col), 11).alias("draw"), (F.col(label_col) > 0).cast("int").alias("label"),
                           passages(F.col(text_col).cast("string")).alias("passages"))
              .toPandas().sort_values(["draw", "label", "passages"]))
    labels = sample["label"].to_numpy(np.float32)
    if len(set(labels)) < 2:
        return QualityModel(None, float(labels.mean()) if len(labels) else 0.5)
    return QualityModel(fit([np.frombuffer(p, np.float16).reshape(-1, N_FEATURES) for p in sample["passages"]], labels))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each whole text from 0 to 1; NULL scores as the empty text does."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t if isinstance(t, str) else None) for t in texts], dtype=float)

    return score(text)
