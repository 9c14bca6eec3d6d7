"""Named program queries over the inbox packages of a folder of tables."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import programs as G
from ratebook.plans.common import inbox_members
from ratebook.session import shared_dir
from ratebook.sources.program_xml import read_elements

DEFAULT_RUN_DATE = _dt.date(2026, 1, 1)


@dataclass
class Programs:
    """The flat program tables of one set of members."""

    unreadable: DataFrame
    programs: DataFrame
    categories: DataFrame
    inputs: DataFrame
    algorithms: DataFrame
    dependencies: DataFrame
    qualifiers: DataFrame
    steps: DataFrame


def programs_of(members: DataFrame) -> Programs:
    """Read each program once and derive its flat tables; they share the persisted elements."""
    elements = read_elements(members).persist(StorageLevel.MEMORY_AND_DISK)
    return Programs(
        unreadable=G.unreadable_programs(elements),
        programs=G.read_programs(elements),
        categories=G.read_categories(elements),
        inputs=G.read_inputs(elements),
        algorithms=G.read_algorithms(elements),
        dependencies=G.classify_dependencies(G.flatten_dependencies(elements)),
        qualifiers=G.read_qualifiers(elements),
        steps=G.read_steps(elements),
    )


def inbox_programs(spark: SparkSession, root: str) -> Programs:
    return programs_of(inbox_members(spark, root))


def violations_of(p: Programs) -> DataFrame:
    return G.validate_programs(p.programs, p.algorithms, p.dependencies, p.steps)


def valid_programs(p: Programs) -> DataFrame:
    """Programs with no validation failure."""
    return p.programs.join(violations_of(p).select("package_id").distinct(), "package_id", "left_anti")


def read_programs(spark: SparkSession, root: str) -> DataFrame:
    """One row per package program with its fifteen export attributes."""
    return inbox_programs(spark, root).programs


def read_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per program category with its parent."""
    return inbox_programs(spark, root).categories


def read_inputs(spark: SparkSession, root: str) -> DataFrame:
    """One row per program input variable."""
    return inbox_programs(spark, root).inputs


def read_algorithms(spark: SparkSession, root: str) -> DataFrame:
    """One row per algorithm with its sequence number."""
    return inbox_programs(spark, root).algorithms.drop("sequence_number_text", "index_text")


def flatten_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """One row per dependency variable at any depth."""
    return inbox_programs(spark, root).dependencies.drop("index_text", "kind", "pos")


def classify_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Each dependency's kind from its type code."""
    return inbox_programs(spark, root).dependencies.select("package_id", "node_path", "ib_type", "kind")


def next_dependency(spark: SparkSession, root: str) -> DataFrame:
    """For each dependency, the next sibling index above its own."""
    return G.next_dependency(inbox_programs(spark, root).dependencies)


def read_qualifiers(spark: SparkSession, root: str) -> DataFrame:
    """One row per table criterion of a table variable."""
    return inbox_programs(spark, root).qualifiers


def read_steps(spark: SparkSession, root: str) -> DataFrame:
    """All rule steps of algorithms and dependencies with their owner."""
    return inbox_programs(spark, root).steps.drop("n_text", "t_text")


def validate_programs(spark: SparkSession, root: str) -> DataFrame:
    """Every validation failure of each program."""
    return violations_of(inbox_programs(spark, root))


def effective_bucket_date(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each program's filing day from its effective date, with a flagged fallback."""
    return G.effective_bucket_date(inbox_programs(spark, root).programs, run_date)


def program_profile(spark: SparkSession, root: str) -> DataFrame:
    """Algorithm, dependency and step counts per program version."""
    p = inbox_programs(spark, root)
    return G.program_profile(p.programs, p.algorithms, p.dependencies, p.steps)


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each category's chain of ancestors up to its root."""
    shared_dir(spark)
    return G.category_paths(spark, inbox_programs(spark, root).categories)
