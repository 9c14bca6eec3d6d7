"""A tamper-evident manifest: a tree of digests over all documents.

Each document is a leaf. The leaves of a source, in order of their ids, are hashed in runs
of 16, the results again in runs of 16, and so on up to the source's root; the sources'
roots are hashed likewise up to one root for the whole dataset. A document is proven by the
digests that stand beside it on its way up: whoever knows the root can check one document
without the others.

Aligned blocks of 256 nodes keep a level of the tree as one string of digests. Fixed-width
substrings of it are hashed to the level above, and the substrings on both sides of a node
are its siblings. The blocks' roots are the nodes of the next, 256 times smaller, step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.ordering import numbered
from ratebook.llm.storage import stored

RUN = 16
BLOCK = RUN * RUN
WIDTH = 64  # hex digits of a digest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes, so that no two documents share an input.

    ``changed`` gives a field another value than the column of its name. Nulls differ from empty texts.
    """
    values = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def manifest(documents: DataFrame, **carried: Column) -> DataFrame:
    """Each document's leaf, its source's root, the dataset's root and the path between them.

    Returns doc_id, leaf, subroot, root and path (siblings before and after the node on each
    level), one row for each row of ``documents``, and the columns ``carried``, computed from the
    document. Documents without source are a source of their own, before all others. Rows that
    repeat a doc_id stand in order of their digests; a null doc_id comes first. A single leaf is
    its own root, with an empty path. An empty table gives an empty result.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    own = F.struct("doc_id", *(c.alias(n) for n, c in carried.items()))
    leaves = documents.select(source.alias("scope"), "doc_id", leaf_digest().alias("node"), own.alias("own"))
    placed = numbered(leaves, "scope", ["doc_id", "node"], "leaves").drop("doc_id")
    proven = _proven(placed, _over_sources)
    return proven.select("own.doc_id", F.col("node").alias("leaf"), F.col("roots")[1].alias("subroot"), F.col("roots")[0].alias("root"), "path", *(f"own.{n}" for n in carried))


def _level_above(level: Column) -> Column:
    """The digests of a level's runs, as one string."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN * WIDTH + 1, F.lit(RUN * WIDTH)), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    """What stands in a node's run before and after it; ``at`` is its place in the level."""
    first, own = (at - at % RUN) * WIDTH, at * WIDTH
    return F.struct(F.substring(level, first + 1, own - first).alias("before"), F.substring(level, own + WIDTH + 1, first + (RUN - 1) * WIDTH - own).alias("after"))


def _proven(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path`` and ``roots`` to nodes (scope, at, size, node, own).

    ``above`` gives the path and roots of the scopes' own roots. Each call climbs two levels.
    """
    row = F.struct("at", "node", "own")
    blocks = nodes.groupBy("scope", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    blocks = blocks.withColumn("low", F.array_join("rows.node", ""))
    blocks = blocks.withColumn("middle", F.when(F.col("size") > 1, _level_above(F.col("low"))))
    blocks = stored(blocks.withColumn("top", F.when(F.col("size") > RUN, _level_above(F.col("middle"))).otherwise(F.coalesce("middle", "low"))), "blocks")
    tops = blocks.select("scope", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"), F.lit(None).cast("string").alias("own"))
    climbed = above(tops) if tops.where("size > 1").isEmpty() else _proven(tops, above)
    higher = climbed.select("scope", F.col("at").alias("block"), F.col("path").alias("rest"), "roots")
    rows = blocks.join(higher, ["scope", "block"]).select("*", F.posexplode("rows").alias("i", "row"))
    i, size = F.col("i"), F.col("size")
    steps = F.array(F.when(size > 1, _siblings(F.col("low"), i)), F.when(size > RUN, _siblings(F.col("middle"), F.floor(i / RUN).cast("int"))))
    return rows.select("scope", "row.at", "size", "row.node", "row.own", F.concat(F.array_compact(steps), "rest").alias("path"), "roots")


def _over_sources(subroots: DataFrame) -> DataFrame:
    """Path and roots of the sources' roots, which are the nodes of one more tree."""
    nodes = subroots.select(F.lit("").alias("scope"), F.col("scope").alias("source"), "node", F.col("scope").alias("own"))
    proven = _proven(numbered(nodes, "scope", ["source"], "sources").drop("source"), _finished)
    return proven.select(F.col("own").alias("scope"), F.lit(0).cast("long").alias("at"), "path", F.concat("roots", F.array("node")).alias("roots"))


def _finished(root: DataFrame) -> DataFrame:
    return root.select("scope", "at", F.array().cast(PATH).alias("path"), F.array("node").alias("roots"))
