"""Exact copies of texts, found by progressive refinement.

Texts are first told apart by length, then by a hash of their first bytes; only
what still looks alike is hashed in full.  What is alike so far is remembered as
a bitmap of fixed size, so texts never move between tasks: only lengths, hashes
and ids do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from runlens.sources.storage import materialize

#: Bytes that the second comparison looks at.
START = 256
#: 64-bit words of the bitmap, at most 4 MB of data in all.  When more groups than bits are alike, more texts
#: are hashed in full than needed; the result stays the same.
WORDS = 1 << 18


def _place(keys: list[str]) -> tuple[Column, Column]:
    """Word and bit of a row's keys in the bitmap."""
    key = F.xxhash64(*keys)
    return F.pmod(F.shiftright(key, 6), F.lit(WORDS)), F.pmod(key, F.lit(64)).cast("int")


def _alike(rows: DataFrame, *keys: str) -> DataFrame:
    """The bitmap of keys that stand in more than one row: at most ``WORDS`` rows."""
    word, bit = _place(list(keys))
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (repeated.select(word.alias("__word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
            .groupBy("__word").agg(F.bit_or("bit").alias("__bits")))


def _marked(rows: DataFrame, bitmap: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``__alike``: whether the bitmap holds the row's keys (it may hold others by chance)."""
    word, bit = _place(list(keys))
    found = rows.withColumn("__word", word).join(F.broadcast(bitmap), "__word", "left")
    return found.withColumn("__alike", F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False))).drop("__word", "__bits")


def find_copies(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` without its text, with the copy that stays.

    ``documents`` needs ``doc_id`` and ``text``.  Texts are equal when all their
    bytes are; null counts as empty.  Added are ``keep_id`` (the largest doc_id
    among equal texts), ``group_size`` (rows with this text) and ``kept``, true
    for exactly one row of each group, also where ids are null (lower than any
    other) or repeated.  Columns of these names in the input are replaced, all
    others pass through.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = documents.drop("keep_id", "group_size", "kept").withColumns({
        "__length": F.octet_length(text), "__start": F.xxhash64(F.substring(text, 1, START))})
    measured = materialize(keyed.select("__length", "__start"), "text-lengths")
    same_length = _marked(measured, _alike(measured, "__length"), "__length").where("__alike")
    rows = _marked(keyed, _alike(same_length, "__length", "__start"), "__length", "__start")
    rows = materialize(rows.withColumns({"__full": F.when(F.col("__alike"), F.sha2(text, 256)),
                                         "__row": F.monotonically_increasing_id()})
                       .drop("text", "__length", "__start", "__alike"), "text-hashes")

    own = [c for c in rows.columns if not c.startswith("__")]
    copies = rows.where("__full is not null").groupBy("__full").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "__row")).alias("__last"))
    # Stored, so that Spark sees its size and can split the rows of a very common text among tasks.
    copies = materialize(copies.where("group_size > 1"), "copied-texts")
    alone = F.col("__last").isNull()
    return rows.where("__full is null").select(
        *own, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")).union(
        rows.where("__full is not null").join(copies, "__full", "left").select(
            *own, F.when(alone, F.col("doc_id")).otherwise(F.col("__last.doc_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (alone | (F.col("__row") == F.col("__last.__row"))).alias("kept")))


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text, the one that ``find_copies`` keeps."""
    rows = materialize(documents.withColumn("__id", F.monotonically_increasing_id()), "numbered-documents")
    kept = find_copies(rows.select("doc_id", "text", F.col("__id").alias("number"))).where("kept").select(F.col("number").alias("__id"))
    return rows.join(kept, "__id", "left_semi").select(*documents.columns)


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays, the number of copies and its text's hash."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return find_copies(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
