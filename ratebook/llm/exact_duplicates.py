"""Exact duplicates, combined in steps that no group of copies can overload.

Copies are first merged inside each task, then inside salted parts of a digest
group, then across the parts. Rows are merged only when their full texts are
equal; the digest decides where a text goes, not what it equals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32


def digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _combined(documents: DataFrame, row: Column, salts: int) -> DataFrame:
    """One row for each distinct text: text, text_sha256, row (the greatest of its copies'), group_size."""
    text = F.coalesce("text", F.lit(""))
    salted = documents.select(
        text.alias("text"), digest(text).alias("text_sha256"), row.alias("row"),
        (F.spark_partition_id() % salts).alias("salt"),  # copies in one task keep one salt and merge there
    )
    parts = salted.groupBy("text_sha256", "salt", "text").agg(F.max("row").alias("row"), F.count("*").alias("group_size"))
    return parts.groupBy("text_sha256", "text").agg(F.max("row").alias("row"), F.sum("group_size").alias("group_size"))


def duplicate_groups(documents: DataFrame, salts: int = SALTS) -> DataFrame:
    """Say for each document which equal text stays: the one with the largest doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row for each row
    of ``documents``. Null texts count as empty. A null doc_id stays only where no
    copy has an id. Rows that repeat both doc_id and text are the same document and
    are marked alike. An empty table gives an empty result.

    Should two different texts ever share a SHA-256 digest, the query fails instead
    of merging them.
    """
    groups = (
        _combined(documents, F.col("doc_id"), salts)
        .groupBy("text_sha256")
        .agg(F.max("row").alias("keep_id"), F.max("group_size").alias("group_size"), F.count("*").alias("texts"))
        .withColumn("keep_id", F.when(F.col("texts") > 1, F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long")).otherwise(F.col("keep_id")))
        .where("group_size > 1")
        .select(F.col("text_sha256").alias("digest"), "keep_id", "group_size")
    )
    rows = documents.select("doc_id", digest(F.col("text")).alias("text_sha256"))
    return rows.join(groups, F.col("text_sha256") == F.col("digest"), "left").select(
        "doc_id",
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("digest").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def unique_documents(documents: DataFrame, salts: int = SALTS) -> DataFrame:
    """One whole row for each distinct text, that with the largest doc_id.

    Keeps the columns of ``documents``. Rows equal in doc_id and text collapse to
    one; ties go to the greater remaining columns. Null texts count as empty and
    come back as empty.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    row = F.struct("doc_id", *(F.col(f"`{c}`") for c in others))
    return _combined(documents, row, salts).select(
        *(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns)
    )
