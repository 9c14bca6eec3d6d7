"""Align the tokens of two tokenizers over the same texts.

Which tokens of one tokenizer cover the same bytes as which of the other? Sparse matrices
say which bytes each token covers; the product of one with the other's transpose links the
tokens that overlap. Where tokens of both end at the same byte, the text falls into groups;
the matrices of tokens and groups link the tokens that share one.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.storage import stored
from ratebook.llm.words import blocks

BLOCK_BYTES = 1 << 18
FREQUENT_PAIRS = 1 << 20

#: How the byte-level tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_shared long, n_links long, groups string, pairs array<long>, uses array<long>"


class Sparse(NamedTuple):
    """A matrix in compressed rows: ``first[i]:first[i + 1]`` are the entries of row i."""

    first: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def covering(sizes: np.ndarray) -> Sparse:
    """Tokens by bytes: each token covers the next ``sizes`` bytes."""
    first = np.append(0, np.cumsum(sizes))
    return Sparse(first, np.arange(first[-1]), np.ones(first[-1], dtype=np.int64))


def transposed(tiling: Sparse) -> Sparse:
    """The transpose of a matrix whose columns have one entry each, in order."""
    return Sparse(np.arange(len(tiling.columns) + 1), tiling.rows(), tiling.values)


def product(a: Sparse, b: Sparse) -> Sparse:
    """Row by row: the rows of ``b`` that a row of ``a`` names, times its entries, added up."""
    sizes = np.diff(b.first)[a.columns]
    ends = np.cumsum(sizes)
    at = np.repeat(b.first[a.columns] - ends + sizes, sizes) + np.arange(sizes.sum())
    rows, columns = np.repeat(a.rows(), sizes), b.columns[at]
    values = np.repeat(a.values, sizes) * b.values[at]
    places = rows * (columns.max(initial=0) + 1) + columns
    if (places[1:] < places[:-1]).any():
        order = np.argsort(places, kind="stable")
        places, rows, columns, values = places[order], rows[order], columns[order], values[order]
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1])[: len(places)])
    sums = np.add.reduceat(values, starts) if len(starts) else values
    return Sparse(np.searchsorted(rows[starts], np.arange(len(a.first))), columns[starts], sums)


class Aligner:
    """A byte-level tokenizer (A) and a piece tokenizer (B)."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.a_sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.most = max(len(self.a_sizes), len(self.b_sizes))
        self.names = [f"{i}{sign}".encode() for sign in ",|;" for i in range(self.most)]

    def _piece(self, i: int) -> bytes:
        name = self.b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """For all texts together: sizes (five for each text), groups, and the linked pairs with the text of each."""
        spaced = [f" {t}" if t else "" for t in texts]
        b_ids = self.b.encode(texts, num_threads=1)
        same = [b"".join(map(self.b_bytes.__getitem__, ids)) == t.encode() for t, ids in zip(spaced, b_ids)]
        a_ids = [self.a.encode_ordinary(t) if s else [] for t, s in zip(spaced, same)]
        b_ids = [ids if s else [] for ids, s in zip(b_ids, same)]
        a, b = (np.fromiter(chain.from_iterable(ids), dtype=np.int64) for ids in (a_ids, b_ids))
        a_first, b_first = (np.append(0, np.cumsum([len(x) for x in ids])) for ids in (a_ids, b_ids))

        a_bytes, b_bytes = covering(self.a_sizes[a]), covering(self.b_sizes[b])
        links = product(a_bytes, transposed(b_bytes))
        ends = np.zeros((2, a_bytes.first[-1] + 1), dtype=bool)
        ends[0, a_bytes.first], ends[1, b_bytes.first] = True, True
        group_of = np.cumsum(np.append(0, ends.all(axis=0)))  # of the token that ends before a byte
        a_group, b_group = (group_of[m.first[1:]] - 1 for m in (a_bytes, b_bytes))
        n_groups = group_of[-1] - 1
        in_group = Sparse(np.arange(len(a) + 1), a_group, np.ones(len(a), dtype=np.int64))
        partners = Sparse(np.arange(n_groups + 1), np.zeros(n_groups, dtype=np.int64), np.bincount(b_group, minlength=n_groups))
        shared = np.append(0, np.cumsum(product(in_group, partners).values))

        group_first = np.append(a_group, n_groups)[a_first]
        link_first = links.first[a_first]
        sizes = np.stack([np.diff(x) for x in (a_first, b_first, group_first, shared[a_first], link_first)], axis=1)
        pairs = a[links.rows()] * len(self.b_bytes) + b[links.columns]
        names = self._signed(a, b, a_group, b_group)
        groups = [b"".join(names[i:j])[:-1] for i, j in zip((a_first + b_first).tolist(), (a_first + b_first)[1:].tolist())]
        return sizes, groups, pairs, np.repeat(np.arange(len(texts)), np.diff(link_first))

    def _signed(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> list[bytes]:
        """Each token's id and the sign behind it, group by group, A before B."""
        a_before, b_before = (np.append(0, np.cumsum(np.bincount(g))) for g in (a_group, b_group))
        names = np.empty(len(a) + len(b), dtype=np.int64)
        names[np.arange(len(a)) + b_before[a_group]] = a + self.most * np.append(a_group[1:] != a_group[:-1], True)[: len(a)]
        names[np.arange(len(b)) + a_before[b_group + 1]] = b + 2 * self.most * np.append(b_group[1:] != b_group[:-1], True)[: len(b)]
        return list(map(self.names.__getitem__, names.tolist()))


def _aligned(ranks: bytes, pieces: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, pieces)
        for batch in batches:
            for block in blocks(batch, size=BLOCK_BYTES):
                sizes, groups, pairs, owners = aligner.align([t or "" for t in block.column("text").to_pylist()])
                size = len(aligner.b_sizes)
                most = size * len(aligner.a_sizes)
                distinct, uses = np.unique(owners * most + pairs, return_counts=True)
                first = pa.array(np.searchsorted(distinct, most * np.arange(block.num_rows + 1)), pa.int32())
                distinct %= most
                lists = [pa.ListArray.from_arrays(first, pa.array(x)) for x in (distinct // size << 32 | distinct % size, uses)]
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), block.column("doc_id"), *map(pa.array, sizes.T), pa.array(groups, pa.binary()).cast(pa.string()), *lists],
                    [field.split()[0] for field in ALIGNED.split(", ")],
                )

    return run


def align_tokenizers(documents: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Encode every whole text, after a space, with two tokenizers and align their tokens.

    Returns one row for each row of ``documents``:

    - row: a number of its own, doc_id
    - n_a, n_b: tokens of the byte-level tokenizer (A) and of the piece tokenizer (B)
    - n_groups: parts of the text between bytes where tokens of both end
    - n_shared: pairs of an A and a B token in the same group; n_links: pairs that overlap
    - groups: the ids, ``a1,a2|b1;a3|b2,b3``, with a semicolon between groups
    - pairs: the distinct pairs of linked ids, as A's id times 2 ** 32 plus B's id; uses: how
      often each is linked

    Special tokens in a text are plain text. Null and empty texts, and texts that tokenizer B
    alters, have no tokens. ``rank_file`` lists A's tokens in base64 with their ranks,
    ``piece_file`` is B's model; both are read once, where the session runs.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()
    with open(piece_file, "rb") as file:
        pieces = file.read()
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(_aligned(ranks, pieces), ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked: pair, n, and whether no partner of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    partners = Window.partitionBy(F.shiftright("pair", 32))  # at most B's vocabulary
    return counts.withColumn("best", F.col("n") == F.max("n").over(partners))


def _frequent(counts: DataFrame, most: int) -> tuple[int, pa.Table]:
    """A frequency that at most ``most`` pairs reach, and those pairs."""
    digits = F.length(F.bin("n"))
    least, total = 64, 0
    for row in counts.groupBy(digits.alias("digits")).count().orderBy(F.desc("digits")).collect():  # 63 rows at most
        total += row["count"]
        if total > most:
            break
        least = row["digits"]
    return least, counts.where(digits >= least).toArrow().sort_by("pair")


def _looked_up(frequent: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = frequent.value
        for batch in batches:
            pairs, uses = batch.column("pairs"), batch.column("uses").flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(pairs.offsets.to_numpy()))
            pairs = pairs.flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            np.add.at(sums[0], owner[found], n[at[found]] * uses[found])
            np.add.at(sums[1], owner[found], best[at[found]] * uses[found])
            first = np.append(0, np.cumsum(np.bincount(owner[~found], minlength=batch.num_rows))).astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(first), pa.array(x[~found])) for x in (pairs, uses)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums[0]), pa.array(sums[1]), *rest], ["row", "count_sum", "n_best", "pairs", "uses"])

    return run


def link_frequencies(aligned: DataFrame, most: int = FREQUENT_PAIRS) -> DataFrame:
    """Say how usual each document's links are in the whole corpus.

    Takes the rows of align_tokenizers, which it writes once, and returns them without pairs
    and uses but with count_sum, the sum over all links of the documents that have the same pair
    of ids linked, and n_best, the links whose pair is the most frequent of its A id.

    Up to ``most`` frequent pairs are sent to all workers; rarer ones are joined.
    """
    aligned = stored(aligned, "aligned")
    counts = stored(pair_counts(aligned), "pair-counts")
    least, frequent = _frequent(counts, most)
    shared = aligned.sparkSession.sparkContext.broadcast([frequent.column(c).to_numpy() for c in ("pair", "n", "best")])
    schema = "row long, count_sum long, n_best long, pairs array<long>, uses array<long>"
    sums = stored(aligned.select("row", "pairs", "uses").mapInArrow(_looked_up(shared), schema), "link-sums")
    rare = sums.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("uses").alias("use"))))
    rare = rare.join(counts.where(F.length(F.bin("n")) < least), "pair").select("row", (F.col("n") * F.col("use")).alias("count_sum"), F.when(F.col("best"), F.col("use")).otherwise(0).alias("n_best"))
    totals = sums.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.drop("pairs", "uses").join(totals, "row")
