"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight and a short vector. A text's score adds the weights of its
terms and the products of the vectors of every pair of them, so that two terms can
mean more together than apart: a word may be harmless until it meets another.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.words import SYMBOLS, Words, blocks, mix, split_words

BLOCK_BYTES = 1 << 19
SAMPLE = 20_000
LEAST_TEXTS = 3
SLOTS = 1 << 22
COMMON_SHARE = 0.2
CLEAR_SURPRISE, LEAST_PACE = 4.0, 0.05
STEMS = (3, 4, 5)


class Machine(NamedTuple):
    """``terms``: sorted slots of terms' hashes; ``weights`` and ``vectors``: theirs; ``bias``: log-odds without terms."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, as (text number, hash) sorted by text.

    Terms are whole words and the first few bytes of longer words, which stand for
    a word's inflected and compound forms.
    """
    words = split_words(texts, SYMBOLS)
    owners = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found = [(owners, words.hashes())]
    for n in STEMS:
        longer = words.ends - words.starts > n
        stems = Words(words.data, words.starts[longer], words.starts[longer] + n, words.first)
        found.append((owners[longer], mix(stems.hashes() + np.uint64(n))))
    owners, terms = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((terms, owners))
    owners, terms = owners[order], terms[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], terms[new]


def _slots(terms: np.ndarray) -> np.ndarray:
    """One of ``SLOTS`` slots for each hash."""
    return (terms % np.uint64(SLOTS)).astype(np.int32)


def _margins(machine: Machine, owners: np.ndarray, places: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text, and the sum of its terms' vectors."""
    sums = np.stack([np.bincount(owners, v[places], texts) for v in machine.vectors.T.copy()], axis=1)
    squares = np.bincount(owners, (machine.vectors**2).sum(axis=1)[places], texts)
    linear = np.bincount(owners, machine.weights[places], texts)
    return machine.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums


def listed_terms(texts: pa.Array) -> pa.ListArray:
    """The slots of each text's distinct terms."""
    owners, terms = hashed_terms(texts)
    ends = np.searchsorted(owners, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_slots(terms)))


class Sample(NamedTuple):
    """Labelled texts as the terms they hold: ``places[first[i]:first[i + 1]]`` are the terms of text i.

    ``terms``: sorted slots of the terms of ``LEAST_TEXTS`` texts or more; ``counts`` and ``toxic``:
    how many texts and toxic texts have them; ``labels``: 1 for toxic texts, else 0.
    """

    terms: np.ndarray
    counts: np.ndarray
    toxic: np.ndarray
    places: np.ndarray
    first: np.ndarray
    labels: np.ndarray


def known_terms(parts: list[pa.ListArray], labels: np.ndarray) -> Sample:
    """Number the terms that stand in enough texts. Beside the result this holds one part's terms at a time."""
    counts = np.zeros(SLOTS, np.int32)
    for part in parts:
        np.add.at(counts, part.flatten().to_numpy(), 1)
    often = counts >= LEAST_TEXTS
    numbers = np.cumsum(often, dtype=np.int32) - 1
    counts = counts[often]
    toxic, places, first = np.zeros(len(counts)), np.empty(counts.sum(dtype=np.int64), np.int32), np.zeros(len(labels) + 1, np.int64)
    text = 0
    for part in parts:
        slots, owners = part.flatten().to_numpy(), pc.list_parent_indices(part).to_numpy()
        known = often[slots]
        own, owners = numbers[slots[known]], owners[known]
        start = first[text]
        places[start : start + len(own)] = own
        np.add.at(toxic, own, labels[text + owners])
        first[text + 1 : text + len(part) + 1] = start + np.cumsum(np.bincount(owners, minlength=len(part)))
        text += len(part)
    return Sample(np.flatnonzero(often), counts, toxic, places, first, labels)


def train(texts: pa.Array, labels: np.ndarray, factors: int = 4, rounds: int = 16, seed: int = 5) -> Machine:
    """Fit the machine to texts and their labels; see ``train_on``."""
    return train_on(known_terms([listed_terms(texts.slice(at, 200)) for at in range(0, len(texts), 200)], labels), factors, rounds, seed)


def train_on(sample: Sample, factors: int = 4, rounds: int = 16, seed: int = 5) -> Machine:
    """Fit the machine by mini-batches with adaptive steps.

    It knows every term of ``LEAST_TEXTS`` texts or more, however little it tells alone: it may
    matter in a pair. Terms share ``SLOTS`` slots, which bounds the machine.

    The first half of the rounds moves terms of many texts and those clearly more or less
    frequent in toxic texts than chance explains. In the second half the vectors of all others
    learn from what is left unexplained, in smaller steps the less a term tells alone.
    """
    terms, counts, toxic, places, first, labels = sample
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    surprise = np.abs(toxic - share * counts) / np.sqrt(share * (1 - share) * counts)
    telling = (surprise >= CLEAR_SURPRISE) | (counts >= COMMON_SHARE * len(labels))
    later = np.where(telling, 0.3, 1.5 * np.clip(surprise / CLEAR_SURPRISE, LEAST_PACE, 1) ** 2)
    rng = np.random.default_rng(seed)
    size = len(counts)
    machine = Machine(terms, np.zeros(size), rng.normal(0, 0.01, (size, factors)), float(np.log(share / (1 - share))))
    steps = np.full((size, factors + 1), 1e-6)
    seen, number = np.zeros(size, dtype=bool), np.zeros(size, dtype=np.int64)
    for n in range(rounds):
        pace = later if n >= rounds // 2 else 0.3 * telling
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 100):
            chosen = order[at : at + 100]
            sizes = first[chosen + 1] - first[chosen]
            rows = np.repeat(np.arange(len(chosen)), sizes)
            own = places[np.repeat(first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            seen[own] = True
            used = np.flatnonzero(seen)
            seen[used], number[used] = False, np.arange(len(used))
            own = number[own]
            batch = Machine(used, machine.weights[used], machine.vectors[used], machine.bias)
            margins, sums = _margins(batch, rows, own, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[chosen])[rows]
            parts = (error * (s[rows] - v[own]) for s, v in zip(sums.T.copy(), batch.vectors.T.copy()))
            slope = np.stack([np.bincount(own, p, len(used)) for p in (error, *parts)], axis=1) / len(chosen)
            slope += 1e-4 * np.column_stack([machine.weights[used], machine.vectors[used]])
            steps[used] += slope**2
            move = 0.1 * slope / np.sqrt(steps[used])
            machine.weights[used] -= telling[used] * move[:, 0]
            machine.vectors[used] -= pace[used, None] * move[:, 1:]
    return machine


def score_texts(machine: Machine, texts: pa.Array) -> np.ndarray:
    """The probability that each text is toxic; texts without known terms get the base rate."""
    owners, terms = hashed_terms(texts)
    terms = _slots(terms)
    if len(machine.terms):
        places = np.minimum(np.searchsorted(machine.terms, terms), len(machine.terms) - 1)
        known = machine.terms[places] == terms
    else:
        places, known = np.zeros(len(terms), dtype=int), np.zeros(len(terms), dtype=bool)
    margins, _ = _margins(machine, owners[known], places[known], len(texts))
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """Train on the ``documents`` (doc_id, text) that have ``labels`` (doc_id, toxic), or on ``sample`` seeded ones if there are more.

    The sample is drawn by ids alone; only its texts are read, beside its at most ``sample``
    ids in every task. The tasks find the terms, so that no text is sent to the driver.
    Rows with a null label are ignored. Without any row the machine answers 0.5.
    """
    labelled = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ids = documents.select("doc_id").join(labelled, "doc_id").withColumn("draw", F.xxhash64("doc_id"))
    drawn = ids.orderBy("draw", "doc_id").limit(sample).distinct()
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    table = rows.orderBy("draw", "doc_id").select("text", "toxic").mapInArrow(_labelled_terms, "terms array<int>, toxic int").toArrow()
    found = known_terms(table.column("terms").chunks, table.column("toxic").to_numpy().astype(float))
    del table
    return train_on(found)


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, size=BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([listed_terms(block.column("text")), block.column("toxic")], ["terms", "toxic"])


def toxicity(documents: DataFrame, machine: Machine) -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic, to the columns of ``documents``.

    Whole texts count. Null and empty texts get the base rate. An existing column of that
    name is replaced. The machine has a few megabytes: its terms come from a bounded sample.
    """
    documents = documents.drop("toxicity")
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string())
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        return pd.Series(np.concatenate([score_texts(shared.value, b.column("text")) for b in blocks(batch, size=BLOCK_BYTES)] or [np.zeros(0)]))

    return documents.withColumn("toxicity", scored("text"))
