"""Encode texts with a BPE tokenizer, long unsplit stretches as a tree of halves.

White space always ends a token, so each distinct word is encoded once for many texts.
A stretch longer than ``LEAF`` bytes is cut into leaves that are encoded side by side;
neighbours are then joined in pairs. Around a join, a growing window is encoded again
until it has a token in common with the left side and one with the right side. Each pair
of neighbouring tokens then stems from some real encoding, which for BPE makes the whole
sequence the encoding of the whole stretch.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ratebook.llm.words import blocks, split_words

BLOCK_BYTES = 1 << 18
LEAF = 512
MOST_KEPT = 100_000
MOST_AT_ONCE = 4096
PUNCTUATION = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"  # not those of contractions and special tokens


class TreeEncoder:
    """Encodes single words, and joins the halves of long ones."""

    def __init__(self, definition: str, leaf: int = LEAF) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.definition = definition
        self.leaf, self.ending = leaf, getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        ids = self.tokenizer.get_vocab()
        names = [b""] * (max(ids.values()) + 1)
        self.final = np.zeros(len(names), dtype=bool)
        for name, i in ids.items():
            names[i] = b" " + name.encode()
            self.final[i] = bool(self.ending) and name.endswith(self.ending)
        self.names = pa.array(names, pa.large_binary())
        self.splits = bool(self.ending) and self.tokenizer.pre_tokenizer is not None and len(self.tokenizer.pre_tokenizer.pre_tokenize_str("ab,.")) == 2
        self.known: dict[str, bytes] = {"": b""}
        self.special = re.compile("|".join(re.escape(t.content) for _, t in sorted(self.tokenizer.get_added_tokens_decoder().items())) or r"(?!)")

    @cached_property
    def plain(self) -> Tokenizer:
        """The tokenizer for text that is normalised already; only long stretches need it."""
        return Tokenizer.from_str(json.dumps(json.loads(self.definition) | {"normalizer": None, "added_tokens": [], "truncation": None, "padding": None}))

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word.

        Letters with punctuation behind them are looked up apart if the tokenizer splits
        there, since the same letters come with many endings. Letters that normalisation gives
        marks of their own stay with the punctuation: the tokenizer may join the two.
        """
        if len(self.known) > MOST_KEPT:
            self.known = {"": b""}
        cores = [w.rstrip(PUNCTUATION) if self.splits else "" for w in words]
        cores = [c if len(c) <= self.leaf and self._letters(c) else "" for c in cores]
        self._learn_letters([c for c in {*cores} - {""} if c not in self.known])
        rests = [w[len(c) :] for w, c in zip(words, cores)]
        fresh = [r for r in {*rests} - {""} if r not in self.known]
        short = self.tokenizer.encode_batch_fast([r if len(r) <= self.leaf else "" for r in fresh], add_special_tokens=False)
        for rest, found in zip(fresh, short):
            self.known[rest] = _packed(found.ids if len(rest) <= self.leaf else self._long(rest))
        return [self.known[c] + self.known[r] for c, r in zip(cores, rests)]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text that each row of ids stands for."""
        if self.tokenizer.decoder is not None:
            return pa.array([self.tokenizer.decode(np.frombuffer(x, dtype="<u4").tolist(), skip_special_tokens=False) for x in ids.to_pylist()], pa.string())
        starts, data = _buffers(ids)  # without a decoder, decoding joins the tokens' names with spaces
        borders, names = _buffers(self.names.take(pa.array(np.frombuffer(data, dtype="<u4"))))
        borders, names = borders[starts // 4].tolist(), bytes(names)
        return pa.array([names[a + 1 : b] for a, b in zip(borders, borders[1:])], pa.binary()).cast(pa.string())

    def _letters(self, text: str) -> bool:
        """Whether a text consists of letters alone, also when normalised."""
        normalizer = self.tokenizer.normalizer
        return text.isalpha() and (text.isascii() or normalizer is None or normalizer.normalize_str(text).isalpha())

    def _learn_letters(self, runs: list[str]) -> None:
        """Encode runs of letters, many in a text; each ends with the only token that has an ending."""
        groups = [runs[i : i + 64] for i in range(0, len(runs), 64)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, dtype="<u4")
            ends = (np.flatnonzero(self.final[ids]) + 1).tolist()
            if len(ends) != len(group):
                self.known.update((r, _packed(self.tokenizer.encode(r, add_special_tokens=False).ids)) for r in group)
                continue
            data = ids.tobytes()
            for run, a, b in zip(group, [0, *ends], ends):
                self.known[run] = data[4 * a : 4 * b]

    def _long(self, text: str) -> list[int]:
        out, at = [], 0
        for m in self.special.finditer(text):
            out += self._unsplit(text[at : m.start()]) + [self.tokenizer.token_to_id(m[0])]
            at = m.end()
        return out + self._unsplit(text[at:])

    def _unsplit(self, text: str) -> list[int]:
        """Cut at the tokenizer's own splits; only a stretch without any needs the tree."""
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        spans = [span for _, span in self.plain.pre_tokenizer.pre_tokenize_str(text)] if self.plain.pre_tokenizer else [(0, len(text))]
        out, run = [], []
        for start, end in [*spans, (len(text), len(text) + self.leaf + 1)]:
            if run and end - run[0] > self.leaf:
                out += self._ids(text[run[0] : run[1]])
                run = []
            if start < len(text) and end - start > self.leaf:
                out += self._tree(text[start:end])
            elif start < len(text):
                run = [run[0] if run else start, end]
        return out

    def _ids(self, text: str) -> list[int]:
        return self.plain.encode(text, add_special_tokens=False).ids

    def _sizes(self, ids: list[int]) -> np.ndarray:
        """Bytes that each token covers: a character of its name stands for a byte."""
        return np.array([len(self.plain.id_to_token(i).removesuffix(self.ending)) for i in ids], dtype=np.int64)

    def _tree(self, text: str) -> list[int]:
        data = text.encode()
        cuts = [0]
        while cuts[-1] < len(data):
            cuts.append(_aligned(data, min(cuts[-1] + self.leaf, len(data))))
        leaves = self.plain.encode_batch_fast([data[a:b].decode() for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        parts = [(a, np.array(e.ids), a + np.cumsum(np.append(0, self._sizes(e.ids)))) for a, e in zip(cuts, leaves)]
        while len(parts) > 1:
            parts = [self._join(data, *parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0][1].tolist()

    def _join(self, data: bytes, left: tuple, right: tuple) -> tuple:
        """Ids of two neighbouring stretches as one; each has its start, ids and token borders."""
        (start, a_ids, a_at), (middle, b_ids, b_at) = left, right
        width = 4
        while True:
            i, k = max(0, len(a_ids) - width), min(len(b_ids), width)
            while i and data[a_at[i]] & 0xC0 == 0x80:
                i -= 1
            while k < len(b_ids) and data[b_at[k]] & 0xC0 == 0x80:
                k += 1
            ids = np.array(self._ids(data[a_at[i] : b_at[k]].decode()))
            at = a_at[i] + np.cumsum(np.append(0, self._sizes(ids.tolist())))
            own = {(p, t): n for n, (p, t) in enumerate(zip(at[:-1].tolist(), ids.tolist()))}
            first = (0, 0) if i == 0 else next(((n, own[x]) for n in range(i, len(a_ids)) if (x := (int(a_at[n]), int(a_ids[n]))) in own), None)
            last = (len(b_ids), len(ids)) if k == len(b_ids) else next(((n, own[x]) for n in range(k - 1, -1, -1) if (x := (int(b_at[n]), int(b_ids[n]))) in own), None)
            if first and last:
                (n, p), (m, q) = first, last
                return start, np.concatenate([a_ids[:n], ids[p:q], b_ids[m:]]), np.concatenate([a_at[:n], at[p:q], b_at[m:]])
            width *= 2


def _aligned(data: bytes, at: int) -> int:
    """The next border between characters."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def _buffers(values: pa.Array) -> tuple[np.ndarray, bytes | pa.Buffer]:
    """Where each value starts, with the end of the last one, and the bytes of all."""
    _, starts, data = values.cast(pa.large_binary()).buffers()
    return np.frombuffer(starts, dtype=np.int64)[values.offset : values.offset + len(values) + 1], data or b""


def _binary(starts: np.ndarray, data: bytes | pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).cast(pa.binary())


class WordTable:
    """The ids of the words met so far, in a few arrays instead of an object for each word."""

    def __init__(self, encoder: TreeEncoder) -> None:
        self.encoder = encoder
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros(0, dtype=np.int64)
        self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, those of its words one after another."""
        words = split_words(texts)
        hashes, where, back = np.unique(words.hashes(lower=False), return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_KEPT:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        fresh = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        for some in np.split(fresh, range(MOST_AT_ONCE, len(fresh), MOST_AT_ONCE)):
            spans = zip(words.starts[where[some]].tolist(), words.ends[where[some]].tolist())
            found = self.encoder.encode([words.data[a:b].tobytes().decode(errors="replace") for a, b in spans])
            self.ids = pa.concat_arrays([self.ids, pa.array(found, pa.large_binary())])
        self.places = np.insert(self.places, at[fresh], np.arange(len(self.ids) - len(fresh), len(self.ids)))
        self.hashes = np.insert(self.hashes, at[fresh], hashes[fresh])
        starts, data = _buffers(self.ids.take(pa.array(self.places[np.searchsorted(self.hashes, hashes)][back])))
        return _binary(starts[words.first], data)


def _encoded(definition: str, leaf: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; each further thread would keep memory
        encoder = TreeEncoder(definition, leaf)
        table = WordTable(encoder)
        for batch in batches:
            for block in blocks(batch, size=BLOCK_BYTES):
                ids = table.encode(block.column("text"))
                n_tokens = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), n_tokens, ids, encoder.decode(ids)], ["doc_id", "n_tokens", "ids", "decoded"])

    return run


def encode_documents(documents: DataFrame, tokenizer_file: str, leaf: int = LEAF) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded, one
    row for each row of ``documents``. Null and empty texts have no tokens. Tokens are those
    of the tokenizer without added special tokens, truncation or padding; special tokens
    written in a text keep their ids. The tokenizer must end tokens at white space.
    ``tokenizer_file`` is read once, where the session runs.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    return documents.select("doc_id", "text").mapInArrow(_encoded(definition, leaf), "doc_id long, n_tokens long, ids binary, decoded string")
