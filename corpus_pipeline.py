"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it has kept. All but the last return rows of ``documents`` unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventweave.llm.decontamination import benchmark_leaks
from eventweave.llm.exact_dedup import exact_duplicates, without
from eventweave.llm.language_id import UNDETERMINED, learn_languages, predict_language
from eventweave.llm.near_dedup import near_duplicates
from eventweave.llm.packing import pack_documents
from eventweave.llm.working import WorkTables
from eventweave.sources.tables import read_table

#: A document whose letters cost so many times what they cost in labelled text is in no labelled language.
MOST_STRANGENESS = 1.6
#: So is a text, however short, most of whose letters occur in no labelled text.
LEAST_KNOWN_LETTERS = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; those without letters or in another language go."""
    found = predict_language(F.col("text"), learn_languages(docs))
    read = docs.select("*", found.alias("_found"))
    return read.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.strangeness") < MOST_STRANGENESS)
                      & (F.col("_found.known_letters") >= LEAST_KNOWN_LETTERS)).drop("_found")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without(docs, benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is a written table that the next one reads."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
