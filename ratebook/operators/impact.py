"""What changes when an input or a rate table changes, and what is read before it is set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_PREFIXES = ["GI", "IX", "LX", "PL", "GL", "PQ", "GQ"]  # inputs, then rate tables
STEP = ["package_id", "owner_path", "step_pos"]


def direct_effects(references: DataFrame) -> DataFrame:
    """Which variable affects which within one step: every variable it reads affects the one it writes."""
    named = references.filter(F.col("prefix").isNotNull() & F.col("var_id").isNotNull())
    variable = F.struct("prefix", F.col("var_id").alias("id"))
    written = named.filter(F.col("source") == "target").select(*STEP, variable.alias("affected"))
    read = named.filter(F.col("source") != "target").select(*STEP, variable.alias("source"))
    return read.join(written, STEP).select("package_id", "source", "affected").distinct()


def effects(direct: DataFrame) -> DataFrame:
    """All effects over any number of steps, each with its shortest distance.

    Ways are put together from two known ones: after k rounds all effects over up to 2 ** k
    steps are known. A round only extends effects of exactly the longest distance so far, since
    every longer shortest way begins with one; a chain of a thousand steps takes ten rounds.
    Needs a checkpoint folder.
    """
    known = direct.withColumn("distance", F.lit(1)).checkpoint()
    span = 1
    while True:
        far = known.filter(F.col("distance") == span).select("package_id", "source", F.col("affected").alias("via"))
        onward = known.select("package_id", F.col("source").alias("via"), "affected", (F.col("distance") + span).alias("distance"))
        longer = far.join(onward, ["package_id", "via"]).groupBy("package_id", "source", "affected").agg(F.min("distance").alias("distance"))
        fresh = longer.join(known, ["package_id", "source", "affected"], "left_anti").checkpoint()
        if fresh.isEmpty():
            return known
        known = known.unionByName(fresh)
        span *= 2


def variable_impact(references: DataFrame) -> DataFrame:
    """Every variable that changes with an input or a rate table, directly or through others.

    ``references`` are those of rules.variable_references; markers and sub-ids don't matter.
    ``distance`` counts the steps from source to affected variable, by the shortest way. A
    source affects itself only through a circle.
    """
    found = effects(direct_effects(references)).filter(F.col("source.prefix").isin(SOURCE_PREFIXES))
    return found.select(
        "package_id", F.col("source.prefix").alias("source_prefix"), F.col("source.id").alias("source_id"),
        F.col("affected.prefix").alias("affected_prefix"), F.col("affected.id").alias("affected_id"), "distance",
    )


def read_before_write(references: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Calculated variables that an algorithm reads though neither it nor one that runs before or with it sets them.

    Algorithms run by sequence number, those without one last; equal numbers run together. Steps of
    an algorithm's dependencies belong to it. ``written`` is ``later`` if only later algorithms set
    the variable, ``never`` if none does.
    """
    turn = F.coalesce(F.col("sequence_number").cast("long"), F.lit(1 << 40)).alias("turn")
    used = references.filter((F.col("prefix") == "PC") & F.col("var_id").isNotNull()).select(
        "package_id", F.substring_index("owner_path", "/", 1).alias("node_path"), "var_id", (F.col("source") == "target").alias("writes"))
    placed = used.join(algorithms.select("package_id", "node_path", turn), ["package_id", "node_path"])
    written = placed.filter("writes").groupBy("package_id", "var_id").agg(F.min("turn").alias("first_written"))
    read = placed.filter("not writes").drop("writes").distinct().join(written, ["package_id", "var_id"], "left")
    return read.filter("first_written is null or first_written > turn").select(
        "package_id", "node_path", "var_id", F.when(F.col("first_written").isNull(), "never").otherwise("later").alias("written"))
