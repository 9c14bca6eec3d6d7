"""Find licence notices by matching templates whose optional and replaceable parts may vary.

A template becomes an automaton over words. It accepts a stretch of text only if every
mandatory word stands there exactly, in order, with nothing between but what the markup
allows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook.llm.license_templates import PHRASES, TEMPLATES
from ratebook.llm.words import SYMBOLS, blocks, split_words

MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+)-(\d+))>>")
ANY = -1


def word_hashes(text: str) -> list[int]:
    return split_words(pa.array([text]), SYMBOLS).hashes().tolist()


class Automaton:
    """States are numbers; ``steps[state]`` lists (word or ANY, next state), ``skips[state]`` states reached for free."""

    def __init__(self, template: str) -> None:
        self.steps: list[list[tuple[int, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        opened, at = [], 0
        for mark in MARKUP.finditer(template):
            self._words(template[at : mark.start()])
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(len(self.steps) - 1)
            elif mark[1] == "endOptional":
                self.skips[opened.pop()].append(len(self.steps) - 1)
            else:
                least, most = int(mark[2]), int(mark[3])
                places = [len(self.steps) - 1 + i for i in range(most + 1)]
                for _ in range(most):
                    self._step(ANY)
                for place in places[least:-1]:
                    self.skips[place].append(places[-1])
        self._words(template[at:])
        self.final = len(self.steps) - 1
        self.start = self._open({0})
        if self.final in self.start:
            raise ValueError("a template needs a mandatory word")

    def _step(self, word: int) -> None:
        self.steps[-1].append((word, len(self.steps)))
        self.steps.append([])
        self.skips.append([])

    def _words(self, text: str) -> None:
        for word in word_hashes(text):
            self._step(word)

    def _open(self, states: set[int]) -> set[int]:
        """The states and all that they reach without a word."""
        found, todo = set(states), list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def first_words(self) -> set[int]:
        return {word for state in self.start for word, _ in self.steps[state]}

    def match(self, words: list[int]) -> int:
        """Number of words of the longest accepted stretch that starts at the first word, or 0."""
        states, longest = self.start, 0
        for i, word in enumerate(words):
            states = self._open({to for s in states for expected, to in self.steps[s] if expected in (word, ANY)})
            if not states:
                break
            if self.final in states:
                longest = i + 1
        return longest


def _scanned(templates: dict[str, str | tuple[str, ...]], phrases: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, Automaton(text)) for label, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
        if any(ANY in a.first_words() for _, a in automata):
            raise ValueError("a template must start with a mandatory word")
        starters: dict[int, list[tuple[str, Automaton]]] = {}
        for label, automaton in automata:
            for word in automaton.first_words():
                starters.setdefault(word, []).append((label, automaton))
        wanted = np.array(list(starters), dtype=np.uint64)
        base = [(np.array(word_hashes(p), dtype=np.uint64), label) for p, label in phrases.items()]
        for batch in batches:
            for block in blocks(batch):
                words = split_words(block.column("text"), SYMBOLS)
                hashes, first = words.hashes(), words.first
                rows: list[list[dict]] = [[] for _ in range(block.num_rows)]

                def add(start: int, length: int, label: str, template: bool) -> None:
                    row = int(np.searchsorted(first, start, side="right")) - 1
                    if start + length <= first[row + 1]:
                        rows[row].append({"label": label, "word": start - int(first[row]), "words": length, "template": template})

                for phrase, label in base:
                    hit = np.ones(max(len(hashes) - len(phrase) + 1, 0), dtype=bool)
                    for i, word in enumerate(phrase):
                        hit &= hashes[i : i + len(hit)] == word
                    for start in np.flatnonzero(hit).tolist():
                        add(start, len(phrase), label, False)
                for start in np.flatnonzero(np.isin(hashes, wanted)).tolist():
                    end = int(first[np.searchsorted(first, start, side="right")])
                    for label, automaton in starters[int(hashes[start])]:
                        if length := automaton.match(hashes[start : min(end, start + len(automaton.steps))].tolist()):
                            add(start, length, label, True)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(rows, MATCHES)], ["doc_id", "n_words", "matches"]
                )

    return run


MATCHES = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("template", pa.bool_())]))


def license_matches(documents: DataFrame, templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Find every licence notice and licence phrase in whole texts.

    Returns doc_id, n_words and matches, one row for each row of ``documents``. A match has its
    label, the number of its first word (from 0), its length in words and whether a template
    (true) or a phrase (false) gave it. Words are runs of ASCII letters, digits and non-ASCII
    characters; A-Z count as a-z. Null and empty texts have no words and no matches.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scanned(dict(templates), dict(phrases)),
        "doc_id long, n_words long, matches array<struct<label: string, word: long, words: long, template: boolean>>",
    )
