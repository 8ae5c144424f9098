"""Fixed splits and samples of documents by hashes of their ids, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose CRC-32 of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def draw(doc_id: Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the id alone."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / float(2**53)
