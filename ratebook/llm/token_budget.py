"""Mix sources to target weights by fitting documents of exact lengths into a word budget."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratebook.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_TAKES = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget`` from below.

    Bounded knapsack by dynamic programming over word totals up to the budget. Counts
    are split into 1, 2, 4, … copies; for every total, the first bundle that reached it
    is kept, which is enough to walk back. It stops as soon as the budget is met exactly.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    bundle_of = np.full(budget + 1, -1, dtype=np.int64)
    bundles: list[tuple[int, int]] = []
    for i in np.flatnonzero((lengths > 0) & (lengths <= budget) & (counts > 0)):
        left, copies = min(int(counts[i]), budget // int(lengths[i])), 1
        while left and not reached[budget]:
            copies = min(copies, left)
            if (words := copies * int(lengths[i])) <= budget:
                fresh = np.flatnonzero(reached[: budget + 1 - words] & ~reached[words:]) + words
                reached[fresh] = True
                bundle_of[fresh] = len(bundles)
                bundles.append((i, copies))
            left, copies = left - copies, copies * 2
        if reached[budget]:
            break
    total = int(np.flatnonzero(reached)[-1])
    while total:
        i, copies = bundles[bundle_of[total]]
        taken[i] += copies
        total -= copies * int(lengths[i])
    return taken


def choose_lengths(table: pd.DataFrame) -> pd.DataFrame:
    """Plan one source: how often all its documents are taken, and how many of each length once more.

    ``table`` has one row for each length. Most of the budget beyond whole rounds is spread
    evenly over the lengths, so the mix keeps the source's range of lengths; the rest, a few
    times the longest document, is fitted exactly.
    """
    table = table.sort_values("size", ignore_index=True)
    lengths, counts = table["size"].to_numpy(np.int64), table["documents"].to_numpy(np.int64)
    total, target = int((lengths * counts).sum()), int(round(table["target"].iloc[0]))
    rounds = target // total if total else 0
    budget = target - rounds * total
    share = max(0.0, (budget - 2 * int(lengths[-1])) / total) if total else 0.0
    extra = np.diff(np.floor(np.cumsum(counts) * share + 1e-9).astype(np.int64), prepend=0)
    extra = np.minimum(extra, counts)
    rest = budget - int((extra * lengths).sum())
    order = np.random.default_rng(7).permutation(len(lengths))
    extra[order] += fill_budget(lengths[order], (counts - extra)[order], max(rest, 0))
    return pd.DataFrame({"source": table["source"], "size": lengths, "rounds": rounds, "extra": extra, "documents": counts})


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_TAKES) -> DataFrame:
    """Share all words among the sources by weight, none above ``most`` times its own size.

    ``sizes`` has source and source_size; sources in code point order, null last, take the
    weights in turn. What a full source can't take goes to the others by weight: sorted by
    size for weight, the full sources come first, so running sums find the common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    levelled = (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.col("open_weight"))
        .withColumn("common", F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything))
    )
    target = F.least(F.coalesce(F.col("common"), F.lit(0.0)) * F.col("weight"), (most * F.col("source_size")).cast("double"))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_TAKES, seed: int = 11) -> DataFrame:
    """Say how often each document enters a mix in which sources have set shares of all words.

    Adds size (words), source_size, target (the source's words in the mix) and copies (how
    often the mix takes the document, 0 to ``most``) to the columns of ``documents``.

    Documents of each length are counted, the plan says how many of a length to take, and a
    seeded draw says which. Only documents of one draw bucket of a length are ever ranked
    together. Rows equal in doc_id and text share their draw and are taken together, so a
    source may miss its target by such repeats. Texts that are null or without words have size 0
    and are never taken; a null source is a source. Existing columns of the added names are
    replaced. An empty table gives an empty result.
    """
    added = ["size", "source_size", "target", "copies"]
    documents = documents.drop(*added)
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    slim = documents.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
    bucket = F.shiftrightunsigned(F.col("draw").bitwiseXOR(F.lit(-(2**63))), 54)  # 1,024 ranges of draws, in their order
    slim = stored(slim.withColumn("bucket", bucket), "sizes")
    cells = stored(slim.groupBy("source", "size", "bucket").agg(F.count("*").alias("documents")), "lengths")
    lengths = cells.groupBy("source", "size").agg(F.sum("documents").alias("documents"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = stored(source_targets(sizes, weights, most), "targets")
    aimed = lengths.join(targets, lengths["source"].eqNullSafe(targets["source"])).select(lengths["source"], "size", "documents", "target")
    plan = stored(
        aimed.groupBy("source").applyInPandas(choose_lengths, "source string, size long, rounds long, extra long, documents long"), "plan"
    )
    same = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    part = plan.where("extra > 0 and extra < documents")
    running = F.sum("documents").over(Window.partitionBy("source", "size").orderBy("bucket"))
    edges = (
        cells.join(part, same(cells, part)).select(cells["source"], cells["size"], "bucket", cells["documents"], "extra")
        .withColumn("upto", running)
        .where("upto >= extra and upto - documents < extra")
        .select("source", "size", "bucket", (F.col("extra") - F.col("upto") + F.col("documents")).alias("nth"))
    )
    ranked = (
        slim.join(edges, same(slim, edges) & (slim["bucket"] == edges["bucket"]))
        .select(slim["source"], slim["size"], "draw", "nth")
        .withColumn("rank", F.row_number().over(Window.partitionBy("source", "size").orderBy("draw")))
        .where("rank = nth")
        .select("source", "size", F.col("draw").alias("last_draw"))
    )
    rules = plan.join(ranked, same(plan, ranked), "left").select(plan["source"], plan["size"], "rounds", "extra", "documents", "last_draw")
    rules = rules.join(targets, rules["source"].eqNullSafe(targets["source"])).select(
        rules["source"].alias("_source"), rules["size"].alias("_size"), "rounds", "source_size", "target",
        F.when(F.col("extra") >= F.col("documents"), F.lit(2**63 - 1)).when(F.col("extra") > 0, F.col("last_draw")).alias("_last"),
    )
    rules = stored(rules, "rules")
    keyed = documents.withColumn("size", word_count(F.col("text"))).withColumn("_draw", draw)
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("rounds") + F.coalesce((F.col("_draw") <= F.col("_last")).cast("long"), F.lit(0)))
    return keyed.join(rules, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        *(F.col(f"`{c}`") for c in documents.columns), "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_TAKES, seed: int = 11) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as the mix takes it."""
    planned = mix_sources(documents.select("doc_id", "text", "source", F.struct("*").alias("_row")), weights, most, seed)
    return planned.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
