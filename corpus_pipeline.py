"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder) and returns a table, which is written before
the next stage reads it; all but the last keep the columns of ``docs``.  The first
adds ``__row``, a key of each row, so that later stages need no keyed copy of the
documents.  ``folder`` holds ``documents``, ``labels`` and
``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from runlens.llm.benchmark_leaks import find_leaks
from runlens.llm.packing import pack_sequences
from runlens.llm.repeated_text import find_repeats
from runlens.llm.similar_texts import similar_texts
from runlens.llm.toxicity import score_toxicity
from runlens.sources.storage import materialize


def own_columns(docs: DataFrame) -> tuple[DataFrame, list]:
    """``docs`` with all columns but doc_id and text under names that no operator uses, and what restores them."""
    names = {c: c if c in ("doc_id", "text") else f"__own_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows, restored = own_columns(docs)
    return score_toxicity(rows, rows, labels).where("not is_toxic").select(*restored).withColumn("__row", F.monotonically_increasing_id())


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, a stored key of each row: ids may be missing or stand in several rows."""
    if "__row" in docs.columns:
        return docs
    return materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, or any if none has an id."""
    rows = with_row_keys(docs)
    groups = similar_texts(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    groups = materialize(groups.join(rows.select("__row", "doc_id"), "__row"), "similar-rows")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first"))
    return rows.join(kept.select("first.__row"), "__row", "left_semi").select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 200-byte passages that occur more than once."""
    rows, restored = own_columns(docs)
    cut = F.col("n_removed") > 0
    new = {"text": F.when(cut, F.col("kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        own = f"__own_{docs.columns.index('n_chars')}"
        new[own] = F.when(cut, F.char_length("kept")).otherwise(F.col(own)).cast("long")
    return find_repeats(rows).withColumns(new).select(*restored)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    rows = with_row_keys(docs)
    leaks = find_leaks(rows.select(F.col("__row").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("__row")).distinct(), "__row", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2,048 ids."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", keep_one_of_similar), ("repeated text", cut_repeated_text),
          ("benchmark leaks", drop_benchmark_leaks), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
