"""Language identification by cross-parsing entropy.

A suffix automaton of some labelled text of a language finds the longest match of what follows in a
document with any part of that text. Cutting a document greedily into such matches gives few, long
phrases in its own language and many short ones in others. A phrase costs the logarithm of the
number of places it can point to; the language in which the document costs least wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventweave.llm.samples import draw

UNDETERMINED = "und"
RESULT = "lang string, score double, known_letters double, strangeness double"
#: The most frequent letters are one symbol each. All others are two, the first of which no frequent letter has.
ONE_SYMBOL, FIRST_SYMBOLS = 180, 70
#: Bound on the transitions of all automata together; many languages, or many letters, share it.
TRANSITIONS = 48_000_000
PIECE_CHARS = 1024
BATCH_CHARS = 1 << 20
#: One passage in this many more is held back to see what text of a language costs.
CHECKED = 5
#: Strangeness is judged as if so many letters of ordinary text came first, as a short text proves little.
ORDINARY_LETTERS = 100
_PHRASE, _STATE = 28, (1 << 28) - 1


@dataclass(frozen=True)
class LanguageSamples:
    """The learned model: each language with the labelled text its automaton is built from.

    ``checks`` are further passages, which show what text of the language usually costs.
    """

    languages: tuple[str, ...]
    texts: tuple[str, ...]
    checks: tuple[tuple[str, ...], ...] = ()


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    excerpts: int = 150, excerpt_chars: int = 300, all_excerpts: int = 15_000) -> LanguageSamples:
    """Takes ``excerpts`` passages of ``excerpt_chars`` characters for each language of the labelled rows.

    With very many languages each gets its share of ``all_excerpts``, so that the sample is bounded by these
    parameters whatever the size of the table; of more labels than that only the most frequent are learned. The
    sample is drawn by a hash of the id. Rows without a label or a text are ignored, and equal passages count
    once. Without any labelled row every text is undetermined.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    languages = [r["lang"] for r in rows.groupBy(F.col(lang_col).alias("lang")).count()
                 .orderBy(F.desc("count"), "lang").limit(all_excerpts).collect()]
    wanted = min(excerpts, max(1, all_excerpts // max(1, len(languages))))
    start = (draw(F.col(id_col), 2) * F.greatest(F.length(text_col) - excerpt_chars, F.lit(0))).cast("int") + 1
    picked = (rows.where(F.col(lang_col).isin(languages))
              .select(F.col(lang_col).alias("lang"), draw(F.col(id_col), 1).alias("draw"),
                      F.substr(F.col(text_col), start, F.lit(excerpt_chars)).alias("excerpt"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt")))
              .where(F.col("rank") <= wanted + wanted // CHECKED).orderBy("lang", "rank").collect())
    passages: dict[str, list[str]] = {lang: [] for lang in sorted(languages)}
    for row in picked:
        passages[row["lang"]].append(row["excerpt"])
    learned = {lang: list(dict.fromkeys(found)) for lang, found in passages.items()}
    held_back = {lang: len(found) // (CHECKED + 1) for lang, found in learned.items()}
    return LanguageSamples(tuple(learned), tuple("\n".join(found[held_back[lang]:]) for lang, found in learned.items()),
                           tuple(tuple(found[:held_back[lang]]) for lang, found in learned.items()))


def suffix_automaton(codes: list[int], n_symbols: int) -> np.ndarray:
    """Transitions of the smallest automaton that reads every part of ``codes``; -1 where it stops."""
    moves, links, lengths, last = [[-1] * n_symbols], [-1], [0], 0
    for code in codes:
        state, new = last, len(moves)
        moves.append([-1] * n_symbols)
        links.append(0)
        lengths.append(lengths[last] + 1)
        while state >= 0 and moves[state][code] < 0:
            moves[state][code] = new
            state = links[state]
        if state >= 0:
            target = moves[state][code]
            if lengths[target] == lengths[state] + 1:
                links[new] = target
            else:
                copy = len(moves)
                moves.append(moves[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                while state >= 0 and moves[state][code] == target:
                    moves[state][code] = copy
                    state = links[state]
                links[target] = links[new] = copy
        last = new
    return np.array(moves, np.int32)


class CrossParser:
    """The automata of all languages in one table, stepping through many texts at once.

    Upper and lower case are the same letter, every run of other characters than letters is one blank, and
    letters that occur in no sample share one symbol that no automaton knows.
    """

    def __init__(self, model: LanguageSamples):
        folded = "".join(model.texts).lower()
        letters = pd.Series([c for c in folded if c.isalpha()], dtype=object).value_counts().index
        self.unknown = min(len(letters), ONE_SYMBOL) + (FIRST_SYMBOLS if len(letters) > ONE_SYMBOL else 0) + 1
        self.symbols = np.zeros((0x110000, 2), np.uint8)
        self.symbols[[i for i in range(0x110000) if chr(i).isalpha()], 0] = self.unknown
        for number, letter in enumerate(letters):
            rare = number - ONE_SYMBOL
            code = ((number + 1, 0) if rare < 0 else
                    (ONE_SYMBOL + 1 + rare % FIRST_SYMBOLS, 1 + rare // FIRST_SYMBOLS % ONE_SYMBOL))
            for form in (letter, letter.upper()):
                if len(form) == 1:
                    self.symbols[ord(form)] = code
        width = self.unknown + 1
        tables, self.roots, self.phrase_bits, size = [], [], [], 0
        longest = 2 * TRANSITIONS // (3 * width * max(1, len(model.texts)))
        for text in model.texts:
            codes = self.encode([text])[0][:longest]
            moves = suffix_automaton(codes.tolist(), width)
            known = moves >= 0
            # Where a match ends a phrase ends, and the next one starts with the character that ended it.
            first = np.where(known[0], moves[0] * width + size + (1 << _PHRASE), size + (1 << _PHRASE))
            table = np.where(known, moves * width + size, first)
            tables.append(table.ravel())
            self.roots.append(size)
            self.phrase_bits.append(np.log2(max(2, len(codes))))
            size += table.size
        self.phrase_bits = np.array(self.phrase_bits)
        self.table = np.concatenate(tables).astype(np.int32)
        self.usual_bits = np.array([self._usual_bits(i, list(texts)) for i, texts in enumerate(model.checks)] or [np.nan])

    def _usual_bits(self, language: int, texts: list[str]) -> float:
        """Bits that a letter of a language's own text costs; NaN when no text was held back."""
        if not texts:
            return np.nan
        bits, letters, _ = self.costs(texts)
        return bits[:, language].sum() / max(1, letters.sum())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all texts end to end, and the numbers of symbols, letters and known letters of each."""
        joined = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        pairs = self.symbols[joined]
        first = pairs[:, 0]
        ends = np.cumsum([len(t) for t in texts])
        keep = pairs > 0
        keep[0:1, 0] = True
        keep[1:, 0] |= first[:-1] > 0  # the first blank of several

        def of_each(marked: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(marked)))[ends], prepend=0)

        return (pairs[keep], of_each(keep.sum(axis=1)), of_each(first > 0), of_each((first > 0) & (first < self.unknown)))

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits by text and language, and the letters of each text: all, and those in a sample.

        Long texts are parsed in pieces of ``PIECE_CHARS`` symbols, side by side.
        """
        symbols, lengths, n_letters, n_known = self.encode(texts)
        pieces = -(-lengths // PIECE_CHARS)
        text = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = (np.cumsum(lengths) - lengths)[text] + number * PIECE_CHARS
        size = np.minimum(PIECE_CHARS, lengths[text] - number * PIECE_CHARS)
        order = np.argsort(-size, kind="stable")
        text, start, size = text[order], start[order], size[order]
        longest = int(size.max(initial=0))
        running = np.searchsorted(-size, -np.arange(longest), side="left")
        phrases = np.zeros((len(self.roots), len(text)), np.int32)
        states = np.repeat(np.array(self.roots, np.int32)[:, None], len(text), axis=1)
        for step in range(longest):
            n = running[step]
            moved = self.table[states[:, :n] + symbols[start[:n] + step]]
            phrases[:, :n] += moved >> _PHRASE
            states[:, :n] = moved & _STATE
        phrases += 1
        bits = [np.bincount(text, row * bit, minlength=len(texts)) for row, bit in zip(phrases, self.phrase_bits)]
        return np.array(bits).T, n_letters, n_known


@lru_cache(maxsize=1)
def _parser(model: LanguageSamples) -> CrossParser:
    return CrossParser(model)


def identify(texts: list[str | None], model: LanguageSamples) -> pd.DataFrame:
    """The languages of some texts; see :func:`predict_language`."""
    out = pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0, "known_letters": 0.0, "strangeness": 0.0})
    if not model.languages:
        return out
    parser, first = _parser(model), 0
    while first < len(texts):
        last, held = first, 0
        while last < len(texts) and (last == first or held + len(texts[last] or "") <= BATCH_CHARS):
            held += len(texts[last] or "")
            last += 1
        bits, letters, known = parser.costs([t or "" for t in texts[first:last]])
        best = bits.argmin(axis=1)
        chance = np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0))
        some = letters > 0
        rows = out.index[first:last][some]
        out.loc[rows, "lang"] = np.array(model.languages, object)[best[some]]
        out.loc[rows, "score"] = 1 / chance.sum(axis=1)[some]
        out.loc[rows, "known_letters"] = known[some] / letters[some]
        # The last phrase is cut off by the end of the text and says nothing.
        usual = parser.usual_bits[best] * ORDINARY_LETTERS
        spent = np.take_along_axis(bits, best[:, None], axis=1)[:, 0] - parser.phrase_bits[best]
        strangeness = (spent + usual) / (letters + ORDINARY_LETTERS) / parser.usual_bits[best]
        out.loc[rows, "strangeness"] = np.nan_to_num(strangeness[some], nan=1.0)
        first = last
    return out


def predict_language(text: Column, model: LanguageSamples) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1), ``known_letters`` and ``strangeness`` for each whole text.

    ``score`` is the winner's share when each language counts 2 to the power of minus its bits;
    ``known_letters`` is the share of the text's letters that occur in the labelled text, low for
    scripts that were never learned. ``strangeness`` is what a letter costs in the winner's language against
    labelled text of that language: about 1 for text in it, more for text in a language never learned. NULL and texts without a letter are ``und`` with score 0. Of
    languages that cost the same, the first by name wins.
    """

    @F.pandas_udf(RESULT)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return identify([t if isinstance(t, str) else None for t in texts], model)

    return predict(text)
