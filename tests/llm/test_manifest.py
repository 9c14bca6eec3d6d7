import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ratebook.llm.manifest import folded_root, leaf_digest, manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size int, node string, own string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The root of a list of digests, and the siblings of each of them."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i - i % 16 : i - i % 16 + 16]
            siblings[k] += run[: i % 16] + run[i % 16 + 1 :]
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], siblings


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r[0], digest(*map(field, r[:5]))) for r in rows if r[1] == s) for s in sources}
    trees = {s: climb([leaf for _, leaf in leaves]) for s, leaves in own.items()}
    root, above = climb([trees[s][0] for s in sources])
    return {
        i: (leaf, trees[s][0], root, digest(*below, *beside))
        for s, beside in zip(sources, above)
        for (i, leaf), below in zip(own[s], trees[s][1])
    }


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 1}, {"é": 257, "z": 600, "": 3, None: 2}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    names = [s for s, n in sizes.items() for _ in range(n)]
    ids = random.Random(1).sample(range(10_000), len(names))
    rows = [(i, s, None if i % 7 == 0 else "en", i % 5, [None, "", "Text Ä", "x"][i % 4], 1, "clash", None) for i, s in zip(ids, names)]
    got = manifest(spark.createDataFrame(rows, SCHEMA), received=leaf_digest(text=F.lower("text")))
    found = got.select("*", proof_digest(F.col("path")).alias("proof"), folded_root(F.col("leaf"), F.col("path")).alias("again"), folded_root(F.col("received"), F.col("path")).alias("tampered")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in found} == expected(rows) and len(found) == len(rows)
    for r in found:
        assert r.again == r.root and (r.tampered == r.root) == (r.doc_id % 4 != 2)


def test_many_sources_and_repeated_rows(spark):
    rows = [(i, f"s{i}", None, None, "t", 1, None, None) for i in range(300)]
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in manifest(spark.createDataFrame(rows, SCHEMA)).select("*", proof_digest(F.col("path")).alias("proof")).collect()} == expected(rows)
    twice = manifest(spark.createDataFrame([rows[0], rows[0], (None, *rows[0][1:])], SCHEMA)).select("doc_id", folded_root(F.col("leaf"), F.col("path")).alias("again"), "root").collect()
    assert len(twice) == 3 and all(r.again == r.root for r in twice)


def test_no_documents(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
