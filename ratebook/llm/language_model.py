"""Score texts with n-gram counts held in a log-frequency Bloom filter.

Words and word pairs are counted over the whole training text. A count is kept as its
level on a logarithmic scale: an item of level 3 is entered as (item, 1), (item, 2) and
(item, 3), and is read back by asking for one level after the other until one is missing.
The filter grows with the corpus, about a byte for each entry, and leaves out nothing.
Workers build its parts into the cluster's shared folder and map them from a local file,
so the filter may be larger than a worker's memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.storage import stored
from ratebook.llm.words import blocks, mix, split_words
from ratebook.session import scratch_path

PART_BITS, PROBES, BITS_PER_ITEM = 1 << 18, 5, 8
SCALE = 1.5
PAIR_SHARE = 0.1
FREQUENT_WORDS = 1 << 18
END = 0x51ED270B0A1FC3D5
LEVEL_SALT, PAIR_SALT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
MERGED_ITEMS = 2_000_000
_read_filters: dict[str, np.ndarray] = {}


class Counts(NamedTuple):
    """What scoring needs from the corpus, of bounded size but for the filter, which it only names.

    ``path`` is the filter's folder and ``parts`` the number of its parts;
    ``means[pair][level]`` the mean count of a level's items (0 for level 0). ``words`` and ``counts`` are the exact counts of the frequent words; ``tokens``
    and ``kinds`` the number of tokens and of different ones.
    """

    path: str
    parts: int
    means: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    tokens: int
    kinds: int


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and an end token, as hashes, and where each text starts."""
    words = split_words(texts)
    return np.insert(words.hashes(), words.first[1:], np.uint64(END)), words.first + np.arange(len(words.first))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; before a text stands the end of another."""
    before = np.roll(tokens, 1)
    before[:1] = END
    return mix(before * PAIR_SALT + tokens)


def _places(keys: np.ndarray, level: int | np.ndarray) -> Iterator[np.ndarray]:
    """The bits, within its part of the filter, that stand for each key at a level."""
    mixed = mix(keys + np.asarray(level).astype(np.uint64) * LEVEL_SALT)
    step = (mixed >> np.uint64(20)) | np.uint64(1)
    for i in range(PROBES):
        yield ((mixed + np.uint64(i) * step) % np.uint64(PART_BITS)).astype(np.int64)


def read_filter(path: str, parts: int) -> np.ndarray:
    """The bits of all parts, copied from the shared folder once by each worker process."""
    if path not in _read_filters:
        _read_filters.clear()
        size = PART_BITS // 8
        with tempfile.TemporaryFile() as file:
            bits = np.memmap(file, np.uint8, "w+", shape=(parts * size,))
        system, folder = pyarrow.fs.FileSystem.from_uri(path)
        for batch in ds.dataset(folder, format="parquet", filesystem=system).to_batches(batch_size=64, batch_readahead=1, fragment_readahead=1):
            for part, data in zip(batch.column("part").to_pylist(), batch.column("bits")):
                bits[part * size : (part + 1) * size] = np.frombuffer(data.as_buffer(), dtype=np.uint8)
        _read_filters[path] = bits
    return _read_filters[path]


def levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The level of each key: probe 1, 2, 3, … until one is missing."""
    found = np.zeros(len(keys), dtype=np.int64)
    parts = np.uint64(len(bits) * 8 // PART_BITS)
    left, starts, level = np.arange(len(keys)), ((keys >> np.uint64(1)) % parts).astype(np.int64) * (PART_BITS // 8), 0

    def has(which: np.ndarray, place: np.ndarray) -> np.ndarray:
        return bits[starts[which] + (place >> 3)] >> (place & 7).astype(np.uint8) & 1 == 1

    while len(left):
        level += 1
        left = left[has(left, next(_places(keys[left], level)))]  # most absent keys go here
        left = left[np.logical_and.reduce([has(left, place) for place in _places(keys[left], level)])]
        found[left] = level
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words and word pairs of a partition, merged while they fit in memory."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> pa.RecordBatch:
        keys = np.concatenate([k for k, _ in held])
        order = np.argsort(keys)
        keys, numbers = keys[order], np.concatenate([n for _, n in held])[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys[starts].view(np.int64)), pa.array(np.add.reduceat(numbers, starts))], ["key", "n"])

    for batch in batches:
        for block in blocks(batch):
            tokens, _ = token_hashes(block.column("text"))
            # the lowest bit tells words from pairs
            for keys in (tokens & ~np.uint64(1), pair_hashes(tokens) | np.uint64(1)):
                held.append(np.unique(keys, return_counts=True))
            if sum(len(k) for k, _ in held) > MERGED_ITEMS:
                yield merged()
    if held:
        yield merged()


def _filter_part(items: pd.DataFrame) -> pd.DataFrame:
    """The bits of one part of the filter, from its items' keys and levels."""
    part = np.zeros(PART_BITS, dtype=bool)
    keys, tops = items["key"].to_numpy(np.int64).view(np.uint64), items["level"].to_numpy()
    for level in range(1, int(tops.max()) + 1):
        for place in _places(keys[tops >= level], level):
            part[place] = True
    return pd.DataFrame({"part": items["part"].iloc[:1], "bits": [np.packbits(part, bitorder="little").tobytes()]})


def learn(documents: DataFrame) -> tuple[Counts, DataFrame]:
    """Count the words and pairs of all ``documents``.

    Returns what scoring needs, with every word and pair in the filter, and the exact counts
    of the words that are not among the frequent ones as a table (key, n).
    """
    is_pair = F.col("key").bitwiseAND(1)
    counted = documents.select("text").mapInArrow(_counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    level = F.floor(F.log(F.col("n") * 1.0000001) / float(np.log(SCALE))).cast("int") + 1
    counted = stored(counted.withColumn("level", level), "ngrams")
    table = counted.groupBy(is_pair.alias("pair"), "level").agg(F.count("*").alias("items"), F.sum("n").alias("total")).toPandas()
    words = table[table["pair"] == 0]
    means = np.zeros((2, int(table["level"].max() if len(table) else 0) + 2))
    for row in table.itertuples():
        means[row.pair, row.level] = row.total / row.items
    means[:, -1] = means.max(axis=1)
    parts = -(-int((table["items"] * table["level"]).sum()) * BITS_PER_ITEM // PART_BITS) or 1
    path = scratch_path(documents.sparkSession, "filter")
    (
        counted.select("key", "level", (F.shiftrightunsigned("key", 1) % parts).alias("part"))
        .groupBy("part").applyInPandas(_filter_part, "part long, bits binary").write.parquet(path)
    )
    least = min((g for g in words["level"] if words.loc[words["level"] >= g, "items"].sum() <= FREQUENT_WORDS), default=10**6)
    vocabulary = counted.where(is_pair == 0)
    frequent = vocabulary.where(F.col("level") >= int(least)).select("key", "n").toPandas().sort_values("key")
    counts = Counts(path, parts, means, frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), int(words["total"].sum()), int(words["items"].sum()))
    return counts, vocabulary.where(F.col("level") < int(least)).select("key", "n")


def _scored(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counts = shared.value
        space = counts.tokens + 0.5 * (counts.kinds + 1)
        bits = read_filter(counts.path, counts.parts)
        for batch in batches:
            for block in blocks(batch):
                tokens, first = token_hashes(block.column("text"))
                kinds, back = np.unique(tokens & ~np.uint64(1), return_inverse=True)
                top = counts.means.shape[1] - 1
                word_counts = counts.means[0, np.minimum(levels(bits, kinds), top)][back]
                pair_counts = counts.means[1, np.minimum(levels(bits, pair_hashes(tokens) | np.uint64(1)), top)]
                before = np.roll(word_counts, 1)
                before[first[:-1]] = counts.means[0, np.minimum(levels(bits, np.array([END & ~1], dtype=np.uint64)), top)]
                single = (word_counts + 0.5) / space
                follows = np.minimum(pair_counts / np.maximum(before, 1), 1)
                chance = np.where(before > 0, PAIR_SHARE * follows + (1 - PAIR_SHARE) * single, single)
                signed = kinds.view(np.int64)
                place = np.minimum(np.searchsorted(counts.words, signed), max(len(counts.words) - 1, 0))
                frequent = counts.words[place] == signed if len(counts.words) else np.zeros(len(kinds), dtype=bool)
                exact = np.log10(np.where(frequent, counts.counts[place], 0.5) + 0.5) if len(counts.words) else np.zeros(len(kinds))
                known = frequent[back]
                sums = lambda values: np.add.reduceat(values, first[:-1])  # no text is empty: each has its end token
                rare = tokens[~known] & ~np.uint64(1)
                ends = np.concatenate(([0], np.cumsum(~known)))[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), block.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(sums(known.astype(np.int64))),
                     pa.array(sums(exact[back]) - np.diff(first) * np.log10(space)), pa.array(sums(np.log10(chance))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(rare.view(np.int64)))],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    return run


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text of ``documents`` with a model of the texts of ``training``.

    Returns, one row for each row of ``documents``: doc_id; n_tokens, its words and one end;
    n_known, those that the training texts have; train_tokens; base_score, the log10
    probability from exact word counts with 0.5 added to each; and score, the model's log10
    probability, which mixes the chance of a word after the one before it with that of the
    word alone, both from the filter.

    Exact counts of frequent words (at most ``FREQUENT_WORDS``) go to every worker; rarer
    words of the texts are joined with their counts. Null texts are empty and consist of the
    end alone. Without training texts all words are unknown.
    """
    counts, rare_words = learn(training)
    shared = documents.sparkSession.sparkContext.broadcast(counts)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        _scored(shared), "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    )
    rows = stored(rows, "scored")
    rare = (
        rows.select("row", F.explode("rare").alias("key")).join(rare_words, "key", "inner")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 0.5) - F.lit(float(np.log10(0.5)))).alias("more"))
    )
    unknown = F.size("rare") * F.lit(float(np.log10(0.5)))
    return rows.withColumn("unknown", unknown).drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("unknown") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )
