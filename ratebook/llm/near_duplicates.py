"""Near-duplicate documents by SuperMinHash, banding, full verification and grouping.

Every document gets a signature in which each register keeps the smallest rank that
any of its shingles drew there. A shingle's ranks come from one permutation of the
registers, drawn step by step, so a text with many shingles needs only the first
steps. Documents that share a band of registers are candidates; candidates are
confirmed on their full shingle sets and then grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.components import components
from ratebook.llm.sieve import matching
from ratebook.llm.storage import stored
from ratebook.llm.words import blocks, mix, shingles, split_words

BLOCK_BYTES = 1 << 19
BANDS, ROWS = 22, 6
BLOCK_WORDS = 400_000
STEP_BITS = np.uint64(56)


def super_minhash(elements: np.ndarray, owners: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Signatures of many sets at once, one row of ``registers`` values for each set.

    ``owners`` names the set of each element, in ascending order. In step j an element
    visits the j-th register of its own random permutation with a rank between j and
    j + 1. A set is done once its largest register is below the next step's ranks.
    """
    low = np.full(texts * registers, np.iinfo(np.uint64).max, dtype=np.uint64)
    order = None
    for step in range(registers):
        draws = mix(elements + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        picks = step + (draws & np.uint64(0xFFFFFFFF)).astype(np.int64) % (registers - step)
        rows = np.arange(len(elements))
        if step == 0:
            visited = picks
        else:
            visited = order[rows, picks]
            order[rows, picks] = order[:, step]
        ranks = (np.uint64(step) << STEP_BITS) | (draws >> np.uint64(32) << np.uint64(24))
        np.minimum.at(low, owners * registers + visited, ranks)
        done = low.reshape(texts, registers).max(axis=1) < (np.uint64(step + 1) << STEP_BITS)
        open_rows = ~done[owners]
        if step == 0:
            order = np.tile(np.arange(registers, dtype=np.uint16), (int(open_rows.sum()), 1))
            order[np.arange(len(order)), picks[open_rows]] = 0
        elif not open_rows.all():
            order = order[open_rows]
        elements, owners = elements[open_rows], owners[open_rows]
        if not len(elements):
            break
    return low.reshape(texts, registers)


def _signed(length: int, bands: int, rows: int):
    weights = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, size=BLOCK_BYTES):
                sets = shingles(split_words(block.column("text")), length)
                sizes = np.array([len(s) for s in sets])
                owners = np.repeat(np.arange(len(sets)), sizes)
                low = super_minhash(np.concatenate(sets), owners, len(sets), bands * rows)
                keys = mix((low.reshape(len(sets), bands, rows) * weights).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                same = [s.sum(dtype=np.uint64).tobytes() + mix(s).sum(dtype=np.uint64).tobytes() if len(s) else None for s in sets]
                full = sizes > 0
                ends = np.concatenate(([0], np.cumsum(full * bands))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("row_key"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].ravel().view(np.int64)))],
                    ["doc_id", "row_key", "n_shingles", "set_key", "bands"],
                )

    return run


def _alike(length: int, percent: int):
    """Keep the pairs of texts whose shingle sets overlap by ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text_a", BLOCK_BYTES):
                left, right = (shingles(split_words(block.column(c)), length) for c in ("text_a", "text_b"))
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)])
                union = np.array([len(x) + len(y) for x, y in zip(left, right)]) - common
                yield block.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    return run


def _linked(length: int, percent: int):
    """Link the texts of one block, or of two, that are alike and not yet connected."""

    def run(table: pd.DataFrame) -> pd.DataFrame:
        sets = shingles(split_words(pa.array(table["text"], pa.large_string())), length)
        sizes = np.array([len(s) for s in sets])
        first = np.cumsum(sizes) - sizes
        places = np.unique(np.concatenate(sets), return_inverse=True)[1]
        nodes, roots, own = (table[c].to_numpy() for c in ("node", "root", "block"))
        roots, links = roots.copy(), []
        two = table["low_block"].iloc[0] != table["high_block"].iloc[0]
        for n in np.flatnonzero(own == table["low_block"].iloc[0]).tolist():
            if (roots == roots[0]).all():
                break
            marked = np.zeros(places.max() + 1, dtype=np.int32)
            marked[places[first[n] : first[n] + sizes[n]]] = 1
            common = np.add.reduceat(marked[places], first)
            alike = (100 * common >= percent * (sizes + sizes[n] - common)) & (roots != roots[n])
            for m in np.flatnonzero(alike & (own != own[n]) if two else alike).tolist():
                if roots[m] != roots[n]:
                    links.append((nodes[n], nodes[m]))
                    roots[roots == roots[m]] = roots[n]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the wanted row_keys, one row for each."""
    return stored(matching(documents.select("row_key", "text"), wanted, "row_key").dropDuplicates(["row_key"]), "compared")


def _star_links(documents: DataFrame, members: DataFrame, length: int, percent: int) -> DataFrame:
    """Compare the members of each band key with the one that shares most keys with others.

    In a group of near copies that is the text which the others were made from, or close to it.
    """
    keys = members.groupBy("band").agg(F.count("*").alias("shared"))
    central = members.join(keys, "band").groupBy("node").agg(F.sum("shared").alias("shared"))
    hubs = members.join(central, "node").groupBy("band").agg(F.max(F.struct("shared", "node", "size")).alias("hub"))
    pairs = (
        members.join(hubs, "band").where(F.col("node") != F.col("hub.node"))
        .where(100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size"))
        .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()
    )
    pairs = stored(pairs, "pairs")
    texts = _texts(documents, pairs.select(F.explode(F.array("a", "b")).alias("row_key")).distinct())
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stored(both.mapInArrow(_alike(length, percent), "a long, b long"), "links")


def _block_links(documents: DataFrame, members: DataFrame, groups: DataFrame, length: int, percent: int) -> DataFrame:
    """Compare all members of a band key that aren't known to be connected, without a row for each pair.

    The members of a key are dealt into blocks of limited text; each two blocks are compared in one task.
    """
    rooted = members.join(groups, "node", "left").select("band", "node", "size", F.coalesce("root", "node").alias("root"))
    keys = rooted.groupBy("band").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.sum("size").alias("words"), F.count("*").alias("members"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same"),
    ).where("low < high and members > 1")
    keys = keys.groupBy("same", "members").agg(F.min("band").alias("band"), F.first("words").alias("words"))  # many keys have the same members
    blocks_of = F.ceil(F.col("words") / BLOCK_WORDS).cast("int")
    dealt = stored(rooted.join(keys.select("band", blocks_of.alias("blocks")), "band").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    texts = _texts(documents, dealt.select(F.col("node").alias("row_key")).distinct())
    dealt = dealt.join(texts.withColumnRenamed("row_key", "node"), "node").select("band", "node", "root", "block", "text", other)
    dealt = dealt.select("band", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"), "node", "root", "block", "text")
    return stored(dealt.groupBy("band", "low_block", "high_block").applyInPandas(_linked(length, percent), "a long, b long"), "links")


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Words end at ASCII white space, A-Z count as a-z, and a shingle is ``length`` words.
    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept
    (doc_id = component_id), one row for each row of ``documents``, then row_key (xxhash64 of
    doc_id and text) and group_key, which tell rows and groups apart whatever their ids.

    Equal shingle sets form one item first, so copies cost nothing later. Within a band
    key, members are compared with the most central one; then those that are still apart
    are compared with all others in blocks. So no link between candidates is lost.
    Two texts at 85 % overlap share none of the default bands once in 20,000 pairs.

    A document without words is empty (0 shingles) and linked with nothing. One with fewer
    words than ``length`` has a single shingle. Rows without doc_id are grouped like others
    but name a group only where no member has an id (then kept is true). Repeated rows share
    their group and flag. An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    signed = stored(
        documents.mapInArrow(_signed(length, bands, rows), "doc_id long, row_key long, n_shingles long, set_key binary, bands array<long>"),
        "signatures",
    )
    items = stored(
        signed.where("set_key is not null").groupBy("set_key")
        .agg(F.min("row_key").alias("node"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")),
        "items",
    )
    members = items.select("node", "size", F.explode("bands").alias("band"))
    shared = members.groupBy("band").count().where("count > 1").select("band")
    members = stored(members.join(shared, "band", "left_semi"), "members")
    stars = _star_links(documents, members, length, percent)
    links = _block_links(documents, members, components(stars), length, percent)
    groups = components(stars.union(links))
    rooted = items.select("set_key", "node", "first_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("group_id"), F.count("*").alias("sets"))
    keys = rooted.join(named, "root").select(F.col("set_key").alias("key"), "group_id", "root")
    return signed.join(keys, F.col("set_key") == F.col("key"), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("component_id"),
        (F.col("key").isNull() | F.col("doc_id").eqNullSafe(F.col("group_id"))).alias("kept"),
        "row_key", F.coalesce("root", "row_key").alias("group_key"),
    )


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    It is the one with the smallest doc_id; rows without doc_id come last. Rows that share a
    doc_id but not their text are judged each for itself. Repeated rows stay together.
    """
    groups = near_duplicates(documents)
    first = groups.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("first_key"))
    return documents.join(first, F.xxhash64(documents["doc_id"], documents["text"]) == first["first_key"], "left_semi")
