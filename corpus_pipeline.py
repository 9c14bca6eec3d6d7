"""Prepare a corpus: drop toxic texts and copies, mix the sources, and encode the result.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns a
DataFrame, which is written and read again as the next step's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.llm import exact_duplicates, near_duplicates, queries, token_budget, tokenization, toxicity
from ratebook.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    machine = queries.toxicity_machine(spark, docs, folder)
    return toxicity.toxicity(docs, machine).where("toxicity < 0.5").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.unique_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the shares that the mix gives their sources; one taken twice stands twice."""
    return token_budget.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids."""
    return tokenization.encode_documents(docs, queries.tokenizer_file()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("source_mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
