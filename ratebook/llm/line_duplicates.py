"""Lines that repeat an earlier line in almost the same words, found by an exact similarity join.

A line is the set of its words. The words are dealt over parts by their hash. Two sets that
overlap enough differ in fewer words than they have parts, so they are equal in some part. Only
lines that share one of their few rarest parts are compared, and then on all their words.

A part holds one to three words, so that few other lines share it even if each word is a common one.
The number of parts depends on the length of a line; a line that may resemble lines dealt over
more parts is also dealt over as many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.sieve import matching
from ratebook.llm.storage import shuffles_removed, stored
from ratebook.llm.words import blocks, mix, split_words

SLOT_BITS = 21

#: A word that stands more often than this in the corpus counts as no more common.
COMMON = 1 << 30

#: Join keys are joined in so many parts, one after the other, as their shuffle is larger than the texts.
PARTS = 3

LONE = 1 << 40  # weight of a word that stands once

SIGNED = [
    ("doc_id", "long"), ("row_key", "long"), ("line", "int"), ("words", "int"), ("set_key", "long"), ("low", "long"), ("high", "long"),
    ("draw_1", "long"), ("draw_2", "long"), *((f"keys_{part}", "array<long>") for part in range(PARTS)),
]


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of the texts, the text each belongs to, and its number there (from 0)."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    owner = pc.list_parent_indices(split).to_numpy()
    return split.flatten(), owner, np.arange(len(owner)) - np.searchsorted(owner, owner)


def _order(owners: np.ndarray, values: np.ndarray, ranks: np.ndarray | None = None) -> np.ndarray:
    """The order by owner, rank (16 bits) and value. One number holds what mostly decides it, which sorts faster than three."""
    packed = owners.astype(np.uint64) << np.uint64(42)
    packed |= values >> np.uint64(22) if ranks is None else ranks.astype(np.uint64) << np.uint64(26) | values >> np.uint64(38)
    order = np.argsort(packed)
    packed, ordered = packed[order], values[order]
    if owners[-1:].max(initial=0) >> 22 or ((packed[1:] == packed[:-1]) & (ordered[1:] != ordered[:-1])).any():
        return np.lexsort((values, owners) if ranks is None else (values, ranks, owners))
    return order


def _word_sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each line, as (line number, hash) in ascending order."""
    words = split_words(lines)
    owners, hashes = np.repeat(np.arange(len(lines)), np.diff(words.first)), words.hashes()
    hashes = hashes[_order(owners, hashes)]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], hashes[new]


def _join_keys(of: np.ndarray, hashes: np.ndarray, weights: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two different sets that are alike share one, as (line number, key) by line.

    Lines are alike only if their lengths lie in one range from a power of two to the next, or
    in two such ranges that adjoin; the shorter line then also gets keys for the longer one's range.
    If at most d words differ, at most d parts do: of more than d parts, the d + 1 rarest
    of either line have one in common. Two lines that both have too few parts share a
    single word among their d + 1 rarest.
    """
    found = [(of[:0], hashes[:0])]
    for up in (0, 1):
        level = np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1 + up
        low = np.left_shift(1, level)
        longest = np.minimum(100 * sizes // percent, 2 * low - 1)
        differing = np.where(longest >= low, (100 - percent) * (sizes + longest) // (100 + percent), 0)
        wanted = differing > 0
        for single in (False, True):
            words = np.flatnonzero(wanted[of])
            if not len(words):
                break
            owner, word = of[words], mix(hashes[words])
            part = word >> np.uint64(22) if single else (word >> np.uint64(32)) % np.maximum(7 * low // 10, 1).astype(np.uint64)[owner]
            order = _order(owner, part << np.uint64(22))
            owner, part = owner[order], part[order]
            first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1]))))
            owner = owner[first]
            keys = mix(np.add.reduceat(word[order], first) + mix(part[first] * np.uint64(64) + level[owner].astype(np.uint64)))
            weight = np.add.reduceat(weights[words][order], first)
            order = _order(owner, keys, 65535 - np.minimum(weight, 65535))
            keys, lone = keys[order], weight[order] >= LONE
            early = np.arange(len(owner)) - np.searchsorted(owner, owner) <= differing[owner]
            found.append((owner[early & ~lone], keys[early & ~lone]))
            wanted &= np.bincount(owner, minlength=len(sizes)) <= differing
    of, keys = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(of, kind="stable")
    return of[order], keys[order]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    for batch in batches:
        for block in blocks(batch):
            total += np.bincount(_slots(split_words(block.column("text")).hashes()), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])


def _signed(weights: np.ndarray, percent: int):
    """Each line with a key of its word set, a sketch of it, and its join keys.

    The join keys are dealt over PARTS lists by their value. Each of two draws is made of three
    words that are the least or greatest of the set in some random order. Each of the 128 bits
    of the sketch (low, high) is the parity of the words that fall on it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                lines, owner, number = _lines(block.column("text"))
                of, hashes = _word_sets(lines)
                sizes = np.bincount(of, minlength=len(lines))
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                first = np.searchsorted(of, full)
                last = np.append(first[1:], len(of)) - 1
                mixed = mix(hashes)
                again = mix(mixed)
                set_keys = mix(np.add.reduceat(mixed, first) + sizes[full].astype(np.uint64))
                bits = mixed >> np.uint64(57)
                bit = np.uint64(1) << (bits & np.uint64(63))
                low, high = (np.bitwise_xor.reduceat(np.where(bits >> np.uint64(6) == half, bit, np.uint64(0)), first) for half in (0, 1))
                draws = (
                    mix(mix(hashes[first] + mix(hashes[last])) + np.minimum.reduceat(mixed, first)),
                    mix(mix(np.maximum.reduceat(mixed, first) + mix(np.minimum.reduceat(again, first))) + np.maximum.reduceat(again, first)),
                )
                of, keys = _join_keys(of, hashes, weights[_slots(hashes)], sizes, percent)
                lists = []
                for part in range(PARTS):
                    chosen = keys % np.uint64(PARTS) == part
                    ends = np.append(np.searchsorted(of[chosen], full), chosen.sum()).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[chosen].view(np.int64))))
                at = pa.array(owner[full])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(at), block.column("row_key").take(at), pa.array(number[full].astype(np.int32)), pa.array(sizes[full].astype(np.int32)),
                     *(pa.array(column.view(np.int64)) for column in (set_keys, low, high, *draws)), *lists],
                    [name for name, _ in SIGNED],
                )

    return run


def _alike(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "later_line"):
                sides = [_word_sets(block.column(c)) for c in ("earlier_line", "later_line")]
                sizes = [np.bincount(of, minlength=block.num_rows) for of, _ in sides]
                of, hashes = (np.concatenate(x) for x in zip(*sides))
                order = np.lexsort((hashes, of))
                of, hashes = of[order], hashes[order]
                twice = (of[1:] == of[:-1]) & (hashes[1:] == hashes[:-1])
                common = np.bincount(of[1:][twice], minlength=block.num_rows)
                yield block.select(["later"]).filter(pa.array(100 * common >= percent * (sizes[0] + sizes[1] - common)))

    return run


def _fitting(percent: int) -> Column:
    """Whether the earlier set e and the later set l can be alike, by their lengths and sketches."""
    differing = F.bit_count(F.col("l.low").bitwiseXOR(F.col("e.low"))) + F.bit_count(F.col("l.high").bitwiseXOR(F.col("e.high")))
    return (
        (100 * F.least("l.words", "e.words") >= percent * F.greatest("l.words", "e.words"))
        & ((100 + percent) * differing <= (100 - percent) * (F.col("l.words") + F.col("e.words")))
        & (F.col("e.set_key") != F.col("l.set_key"))
        & (F.struct("e.doc_id", "e.line", "e.set_key") < F.struct("l.doc_id", "l.line", "l.set_key"))
    )


def _late_sets(documents: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keys of the word sets that resemble a set which first stood earlier.

    Sets are first compared with the earliest one that drew the same key, which settles most
    members of a large group of similar lines. The others are then joined on all their keys.
    """
    about = ["doc_id", "line", "set_key", "words", "low", "high"]
    pair = [F.col("e.set_key").alias("earlier"), F.col("l.set_key").alias("later")]
    # Copies of a line draw the same keys, so the earliest line of a draw is also the first of its set.
    drawn = signed.select(*about, F.explode(F.array("draw_1", "draw_2")).alias("draw"))
    heads = drawn.groupBy("draw").agg(F.min(F.struct(*about)).alias("head"), F.min("set_key").alias("least"), F.max("set_key").alias("most")).where("least < most").select("draw", "head.*")
    pairs = drawn.alias("l").join(heads.alias("e"), F.col("l.draw") == F.col("e.draw")).where(_fitting(percent)).select(*pair)
    late = _confirmed(documents, sets, pairs, percent)

    firsts = stored(sets.join(late.withColumn("late", F.lit(1)), "set_key", "left").select("id", F.coalesce("late", F.lit(0)).alias("late")), "firsts")
    fits = (2 * F.col("l.late") + F.col("e.late") < 2) & _fitting(percent)
    found = []
    for part in range(PARTS):
        keys = F.col(f"keys_{part}")
        # Both sides of this join are the same rows, late ones included, so that they are shuffled once.
        keyed = signed.where(F.size(keys) > 0).select("id", *about, keys.alias("keys")).join(firsts, "id").select(*about, "late", F.explode("keys").alias("key"))
        pairs = keyed.alias("l").join(keyed.alias("e"), F.col("l.key") == F.col("e.key")).where(fits).select(*pair)
        found.append(stored(pairs.distinct(), "found"))
    return late.union(_confirmed(documents, sets, reduce(DataFrame.union, found), percent))


def _confirmed(documents: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The later sets of the pairs that are alike in all words, read again where each set first stood."""
    pairs = stored(pairs.distinct(), "pairs")
    wanted = matching(sets.select("set_key", "row_key", "line"), pairs.select(F.explode(F.array("earlier", "later")).alias("set_key")).distinct(), "set_key")
    wanted = stored(wanted.select("set_key", F.xxhash64("row_key", "line").alias("place")), "wanted")
    lines = documents.select("row_key", F.posexplode(F.split("text", "\n")).alias("line", "words")).select(F.xxhash64("row_key", "line").alias("place"), "words")
    lines = stored(matching(lines, wanted, "place").select("set_key", "words").dropDuplicates(["set_key"]), "compared")
    both = pairs.join(lines.toDF("earlier", "earlier_line"), "earlier").join(lines.toDF("later", "later_line"), "later")
    alike = both.select("later", "earlier_line", "later_line").mapInArrow(_alike(percent), "later long")
    return stored(alike.select(F.col("later").alias("set_key")).distinct(), "late")


def repeated_lines(documents: DataFrame, percent: int = 80, common: int = COMMON) -> DataFrame:
    """The lines whose words overlap with those of an earlier line by at least ``percent`` of their union.

    Earlier means a smaller doc_id or, in one document, a smaller line number; lines are numbered
    from 0. Returns row_key (a hash of doc_id and text) and lines, the sorted numbers of such lines
    of a document. Words end at white space, A-Z count as a-z; repeats within a line don't count.
    Lines without words never repeat. All rows equal in doc_id and text are one document.
    ``percent`` is 75 or more: below, similar lines need not share a key.
    ``common`` is the count above which words are taken as equally common; it changes no result.
    """
    if percent < 75:
        raise ValueError("percent must be 75 or more")
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    with shuffles_removed(documents.sparkSession):
        counts = documents.select("text").mapInArrow(_frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
        weights = np.full(1 << SLOT_BITS, LONE)
        weights[counts["slot"].to_numpy()] = 64 * (1 + np.log2(np.maximum(common / counts["n"].to_numpy(), 1)))
        signed = documents.mapInArrow(_signed(weights, percent), ", ".join(map(" ".join, SIGNED)))
        signed = stored(signed.withColumn("id", F.monotonically_increasing_id()), "lines")
        sets = signed.groupBy("set_key").agg(F.min(F.struct("doc_id", "line", "row_key", "id")).alias("first"))
        sets = stored(sets.select("set_key", "first.row_key", "first.line", "first.id"), "sets")
        staying = sets.join(_late_sets(documents, signed, sets, percent), "set_key", "left_anti")
        # By place, not by id: rows equal in doc_id and text keep the same lines.
        repeats = signed.select("row_key", "line").join(staying, ["row_key", "line"], "left_anti")
        return stored(repeats.groupBy("row_key").agg(F.sort_array(F.collect_set("line")).alias("lines")), "repeats")


def without_repeated_lines(documents: DataFrame, percent: int = 80, common: int = COMMON) -> DataFrame:
    """``documents`` without the lines that repeat an earlier one; see ``repeated_lines``.

    Keeps all rows and columns and adds n_lines (before) and n_removed. A document that loses
    every line has an empty text; a null text stays null and has no lines. Existing columns of
    the added names are replaced.
    """
    documents = documents.drop("n_lines", "n_removed")
    repeats = repeated_lines(documents, percent, common).select(F.col("row_key").alias("_row_key"), F.col("lines").alias("_lines"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_lines", i)), "\n")
    joined = documents.join(repeats, F.xxhash64("doc_id", "text") == F.col("_row_key"), "left")
    return joined.select(
        *(F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_removed"),
    )
