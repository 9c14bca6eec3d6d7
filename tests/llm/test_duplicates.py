import hashlib
import random
import time
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratebook.llm import queries
from ratebook.llm.components import components
from ratebook.llm.exact_duplicates import duplicate_groups, unique_documents
from ratebook.llm.line_duplicates import _join_keys, _word_sets, without_repeated_lines
from ratebook.llm.near_duplicates import distinct_documents, near_duplicates, super_minhash
from ratebook.llm.storage import shuffles_removed, stored


def words(rng, n):
    return [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randint(0, 99)) for _ in range(n)]


def groups(pairs, items):
    root = {i: i for i in items}
    for _ in items:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_exact_groups_keep_the_largest_id(spark):
    rows = [(1, "a"), (5, "a"), (3, "a "), (4, None), (6, ""), (None, "n"), (7, "A"), (8, "x" * 100_000), (9, "x" * 100_000), (9, "x" * 100_000)]
    got = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got}
    assert found == {1: (5, 2, False), 5: (5, 2, True), 3: (3, 1, True), 4: (6, 2, False), 6: (6, 2, True), None: (None, 1, True), 7: (7, 1, True), 8: (9, 3, False), 9: (9, 3, True)}
    assert next(r.text_sha256 for r in got if r.doc_id == 4) == hashlib.sha256(b"").hexdigest()


def test_exact_groups_equal_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    got = sorted(tuple(r) for r in queries.duplicate_documents(spark, sf001).collect())
    assert got == sorted(con.execute(queries.DUPLICATE_DOCUMENTS_SQL).fetchall())


def test_unique_documents_keep_whole_rows(spark):
    rows = [(1, "a", "x", 1), (2, "a", "y", 2), (2, "a", "y", 2), (3, None, "z", 3)]
    got = unique_documents(spark.createDataFrame(rows, "doc_id long, text string, salt string, group_size int"))
    assert got.columns == ["doc_id", "text", "salt", "group_size"]
    assert sorted(map(tuple, got.collect())) == [(2, "a", "y", 2), (3, "", "z", 3)]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(documents, percent):
    rng = random.Random(percent)
    base = [words(rng, n) for n in (60, 80, 200, 700, 6, 5)]
    texts = []
    for text in base:
        for changes in (0, 0, 1, 1, 2, 3, 4, 6, 9):
            copy = list(text)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice("ABC")
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy).upper())
    texts += [None, "", "  \n", "two words", "Two Words", "é", "é", " "]

    def shingles(text):
        w = [x.lower() for x in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if x]
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = groups(pairs, range(len(texts)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(*texts), percent=percent).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_near_duplicates_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).collect() == []
    rows = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, None)], "doc_id long, text string")
    assert sorted((r.component_id, r.kept) for r in near_duplicates(rows).collect()) == [(3, False), (3, True), (3, True), (4, True)]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    text = "a b c d e f g"
    rows = [(None, text, "x"), (None, text.upper(), "y"), (7, "h i j k l m n", "z"), (7, "o p q r s t u", "z"), (5, "o p q r s  t u", "z"), (8, None, "z"), (None, "", "z")]
    got = distinct_documents(spark.createDataFrame(rows, "doc_id long, text string, row_key string"))
    kept = [tuple(r) for r in got.collect()]
    assert len(kept) == 5 and sum((r[1] or "").lower() == text for r in kept) == 1
    assert {rows[2], rows[4], rows[5], rows[6]} <= set(kept)


def test_signatures_estimate_the_overlap():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 900, dtype=np.uint64)
    both = np.concatenate([pool[:600], pool[300:]])
    low = super_minhash(both, np.repeat([0, 1], 600), 2, 132)
    assert abs((low[0] == low[1]).mean() - 1 / 3) < 0.13


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101)]
    random.Random(3).shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100, 103: 100}


@pytest.mark.parametrize("common", [3, 256])
def test_repeated_lines_equal_brute_force(documents, common):
    rng = random.Random(4)
    lines = [words(rng, rng.choice([1, 2, 4, 5, 9, 12, 30])) for _ in range(40)]
    texts = []
    for _ in range(25):
        text = []
        for _ in range(rng.randint(1, 8)):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 0, 1, 1, 3])):
                line[rng.randrange(len(line))] = rng.choice("xyz")
            text.append(" ".join(line))
        texts.append("\n".join(text))
    texts += [None, "", "\n\n", texts[0]]
    seen, want = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            own = {w.lower() for w in line.split()}
            if not own or not any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        want.append(None if text is None else "\n".join(kept))
    got = {r.doc_id: r.text for r in without_repeated_lines(documents(*texts), common=common).collect()}
    assert got == dict(enumerate(want))


def test_steps_leave_no_shuffle_files(spark):
    disks = Path(spark.sparkContext._temp_dir).parents[1]
    files = lambda: set(disks.glob("blockmgr-*/*/shuffle_*.data"))
    before, name = files(), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting = spark.conf.get(name, None)
    with shuffles_removed(spark):
        assert stored(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts").count() == 7
    for _ in range(50):
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert spark.conf.get(name, None) == setting


@pytest.mark.parametrize("percent", [75, 80, 90])
def test_similar_lines_share_a_join_key(percent):
    rng = random.Random(percent)
    lines = []
    for size in (3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 33, 64, 120) * 3:
        line = [f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(size)]
        for _ in range(8):
            copy = list(line)
            for _ in range(rng.randint(0, max(1, size // 7))):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = [f"n{rng.randrange(400)}"] * rng.randint(0, 1)
                copy = copy or ["w"]
            lines.append(" ".join(copy))
    of, hashes = _word_sets(pa.array(lines))
    sizes = np.bincount(of, minlength=len(lines))
    owners, keys = _join_keys(of, hashes, (64 + hashes % np.uint64(500)).astype(np.int64), sizes, percent)
    sets = [set(line.split()) for line in lines]
    drawn = [set(keys[owners == i].tolist()) for i in range(len(lines))]
    alike = [(a, b) for a, b in combinations(range(len(lines)), 2) if sets[a] != sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(alike) > 100
    assert all(drawn[a] & drawn[b] for a, b in alike)
