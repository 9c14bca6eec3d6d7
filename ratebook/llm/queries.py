"""The text-corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import exact_duplicates, language_model, license_scan, line_duplicates, near_duplicates, nearest_vectors, page_text, token_alignment, token_budget, tokenization, toxicity
from ratebook.llm.license_templates import OPENINGS

TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_RANKS, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"

#: The rows of duplicate_documents, for tests.
DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column) -> Column:
    """One of five fixed parts of the documents; those without id are in part 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(4))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with set shares of the sources takes."""
    mixed = token_budget.mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which of the copies stays."""
    return exact_duplicates.duplicate_groups(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What a reader sees on each web page."""
    return page_text.page_texts(read(spark, folder, "pages")).select("page_id", "url", "text")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of four fifths of them."""
    documents = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id")) == 1
    scored = language_model.score_documents(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of them."""
    documents = read(spark, folder, "documents")
    scored = toxicity.toxicity(documents, toxicity_machine(spark, documents, folder))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def toxicity_machine(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.Machine:
    """Train on the labelled documents outside the held-out part."""
    labels = read(spark, folder, "labels")
    return toxicity.fit(documents, labels.where(fold(F.col("doc_id")) != 0))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose shingles of five words overlap by 85 percent or more."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), percent=85).drop("row_key", "group_key")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, and where."""
    found = license_scan.license_matches(read(spark, folder, "documents"))
    base = F.filter("matches", lambda m: ~m["template"])
    start = F.transform(base, lambda m: m["word"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    full = F.exists("matches", lambda m: m["template"] & ~m["label"].isin(*OPENINGS))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(full, 1.0).when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"),  # whole notice, name or opening of a licence, nothing
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = tokenization.encode_documents(read(spark, folder, "documents"), tokenizer_file())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that nearly repeat an earlier line of the corpus."""
    return line_duplicates.without_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how usual these overlaps are."""
    aligned = token_alignment.align_tokenizers(read(spark, folder, "documents"), tokenizer_file(BYTE_LEVEL_RANKS), tokenizer_file(PIECE_MODEL))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = token_alignment.link_frequencies(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")
