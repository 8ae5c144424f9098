"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventweave.llm.decontamination import benchmark_leaks
from eventweave.llm.exact_dedup import exact_duplicates
from eventweave.llm.language_id import learn_languages, predict_language
from eventweave.llm.near_dedup import near_duplicates
from eventweave.llm.packing import pack_documents
from eventweave.llm.paragraph_dedup import repeated_passages
from eventweave.llm.quality import learn_quality, quality_score
from eventweave.llm.samples import in_fold
from eventweave.llm.sharding import shard_by_bytes
from eventweave.llm.subword_lm import score_texts
from eventweave.llm.suffix_dedup import remove_repeated_strings
from eventweave.llm.toxicity import learn_toxicity, toxicity_score
from eventweave.sources.tables import read_table

TOXIC_FROM = 0.7
GOOD_FROM = 0.7


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.known_letters"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    # Labels grow with the documents, so they are never sent whole to every executor.
    known = labels.where(~held_out).select("doc_id", "toxic").hint("merge")
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity_score(F.col("text"), learn_toxicity(labelled)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    labelled = docs.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", "quality"), "doc_id")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), learn_quality(labelled)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scores = score_texts(docs, ~held_out, _tokenizer_file("piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size."""
    return (shard_by_bytes(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of each group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), _tokenizer_file("word_bpe_49k.json"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose word shingles agree by 0.8 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the documents that repeat a benchmark item."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat within or between documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents"))
