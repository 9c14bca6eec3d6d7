import math
import os
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ratebook.llm import license_templates, queries
from ratebook.llm.language_model import learn, levels, pair_hashes, read_filter, score_documents, token_hashes
from ratebook.llm.license_scan import license_matches
from ratebook.llm.nearest_vectors import nearest_vectors
from ratebook.llm.page_text import page_texts, visible_text
from ratebook.llm.token_budget import fill_budget, mix_sources, mixed_documents
from ratebook.llm.tokenization import _encoded, encode_documents
from ratebook.llm.toxicity import score_texts, train


def test_budget_is_met_exactly_where_possible():
    rng = np.random.default_rng(2)
    for _ in range(60):
        lengths, counts = np.unique(rng.integers(1, 40, 6)), None
        counts = rng.integers(0, 4, len(lengths))
        reach = {0}
        for length, count in zip(lengths.tolist(), counts.tolist()):
            reach = {r + k * length for r in reach for k in range(count + 1)}
        budget = int(rng.integers(0, 150))
        taken = fill_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == max(r for r in reach if r <= budget)


def test_mix_meets_the_targets(spark):
    rng = np.random.default_rng(3)
    sizes = {"b": 400, "a": 20, "c": 300, None: 200}
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 30))), s) for i, s in enumerate([s for s, n in sizes.items() for _ in range(n)])]
    rows += [(len(rows), None, "b"), (len(rows) + 1, "", "zero")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    own = Counter()
    for r in got:
        own[r.source] += r.size
    total, weights = sum(own.values()), {"a": 5, "b": 2, "c": 1, "zero": 5, None: 2}
    full, target = set(), {}
    while True:  # share what is left until no source is above three times its size
        left, open_weight = total - sum(3 * own[s] for s in full), sum(w for s, w in weights.items() if s not in full)
        target = {s: 3 * own[s] if s in full else left * w / open_weight for s, w in weights.items()}
        if not (more := {s for s in target if target[s] > 3 * own[s]}):
            break
        full |= more
    taken = Counter()
    for r in got:
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 3 and abs(r.target - target[r.source]) < 1e-6 and r.source_size == own[r.source]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mixed_documents(docs).count() == sum(r.copies for r in got if r.size)
    assert mix_sources(docs.limit(0)).collect() == []


def test_tokens_equal_the_library(documents):
    texts = ["", None, "Hello, world's  best\n\ttokens!!", "x" * 3000, "añb" * 900 + "!?" * 700, "<|endoftext|>abc", "SERGİSİ. ÜNİVERSİTESİ, Straße, क़लम,", "é́ İΣ ½²  字漢🙂" * 3, "12345678901" * 80]
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    for row in encode_documents(documents(*texts), queries.tokenizer_file(), leaf=64).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoder_keeps_little_for_each_word():
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    words = [f"{'abcdefghij'[i % 10]}{i:x}z" for i in range(20_000)]
    batches = [pa.record_batch({"doc_id": [i], "text": [text]}) for i, text in enumerate(["a", " ".join(words)])]
    encoded = _encoded(definition, 512)(iter(batches))
    next(encoded)
    tracemalloc.start()
    try:
        assert next(encoded).num_rows == 1
        assert tracemalloc.get_traced_memory()[0] < 800 * len(words)
    finally:
        tracemalloc.stop()


def test_base_scores_equal_exact_counts(documents, monkeypatch):
    texts = ["a b a b c", "A b", None, "z z y", "", "a b a b q"]
    docs = documents(*texts)
    train_docs = docs.where("doc_id < 4")
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = Counter(w for t in tokens[:4] for w in t)
    n, v = sum(counts.values()), len(counts)
    for frequent in (1 << 20, 2):  # with few frequent words the others are joined
        monkeypatch.setattr("ratebook.llm.language_model.FREQUENT_WORDS", frequent)
        for r in score_documents(docs, train_docs).collect():
            own = tokens[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
            assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
            assert r.score < 0
    assert all(r.n_known == 0 for r in score_documents(docs, docs.limit(0)).collect())


def test_filter_grows_and_keeps_what_was_seen_once(documents):
    sizes = []
    for n in (10, 100_000):
        text = " ".join(f"w{i}" for i in range(n))
        counts, _ = learn(documents(text))
        tokens, _ = token_hashes(pa.array([text]))
        bits = read_filter(counts.path, counts.parts)
        assert (levels(bits, tokens & ~np.uint64(1)) >= 1).all() and (levels(bits, pair_hashes(tokens) | np.uint64(1)) >= 1).all()
        sizes.append(len(bits))
    assert sizes[1] > 5 * sizes[0]


def test_known_text_is_likelier_than_its_words_alone(spark, sf001):
    rows = [r for r in queries.text_probabilities(spark, sf001).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_machine_learns_a_pair_that_single_words_miss():
    # made-up texts: each word is harmless alone, "fools" with "northerners" is not
    kinds = [("fools", "day", 0), ("happy", "northerners", 0), ("fools", "northerners", 1), ("happy", "day", 0)]
    texts = [f"some {a} and {b} again{i % 7}" for i in range(300) for a, b, _ in kinds]
    machine = train(pa.array(texts), np.array([y for _ in range(300) for *_, y in kinds], dtype=float))
    scores = score_texts(machine, pa.array([f"{a} {b}" for a, b, _ in kinds] + ["", None]))
    assert (scores[:4] > 0.5).tolist() == [False, False, True, False] and np.isfinite(scores).all()


def test_machine_learns_a_pair_of_rare_words_that_tell_nothing_alone():
    # made-up texts: a tenth is toxic, mostly for another word; "muppets" and "northerners" are rare and toxic only together
    rng = np.random.default_rng(1)
    n, share = 20_000, 1 / np.arange(1, 3001)
    texts = [[f"word{i}" for i in row] for row in rng.choice(3000, (n, 15), p=share / share.sum())]
    toxic = rng.random(n) < 0.1
    order = rng.permutation(n)
    toxic[order[:20]] = False
    for i in np.flatnonzero(toxic):
        texts[i].append(f"vile{i % 5}")
    toxic[order[:20]] = True
    for i in order[:400]:
        texts[i].append("muppets")
    for i in [*order[:20], *order[400:1380]]:
        texts[i].append("northerners")
    machine = train(pa.array([" ".join(t) for t in texts]), toxic.astype(float))
    scores = score_texts(machine, pa.array([f"word1 word7 {x} word20" for x in ("muppets northerners", "muppets", "northerners")]))
    assert (scores > 0.5).tolist() == [True, False, False]


def test_training_holds_little_beside_the_terms_of_the_texts():
    rng = np.random.default_rng(1)
    texts = pa.array([" ".join(map(str, row)) for row in rng.integers(10_000, 60_000, (2000, 1000))])
    tracemalloc.start()
    train(texts, np.arange(2000) % 2.0, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6, peak


def test_toxic_documents_of_the_held_out_part(spark, sf001):
    labels = {r.doc_id: r.toxic for r in queries.read(spark, sf001.replace("sf0.01", "sf0.1"), "labels").collect()}
    rows = [r for r in queries.toxic_documents(spark, sf001.replace("sf0.01", "sf0.1")).collect() if r.held_out and r.doc_id in labels]
    caught = [r.predicted for r in rows if labels[r.doc_id] == 1]
    alarms = [r.predicted for r in rows if labels[r.doc_id] == 0]
    assert sum(caught) > 0.85 * len(caught) and sum(alarms) < 0.01 * len(alarms)


def test_license_templates_and_phrases(documents):
    texts = ["Licensed under the Apache License, Version 2.0.", "licensed under an apache license version 2.0", "x CC-BY y cc by", None, "Copyright (c) 2020 Ann Lee. All rights reserved!",
             "GNU General Public License, version 3", "cc", "by cc", "Licensed under CC BY 4.0", "Licensed under 4.0", "licensed under a Creative Commons Attribution 4.0 license"]
    got = {r.doc_id: (r.n_words, sorted((m.label, m.word, m.words, m.template) for m in r.matches)) for r in license_matches(documents(*texts)).collect()}
    assert got[0] == (8, [("apache-2.0", 0, 8, True)]) and got[1] == (8, [])
    assert got[2] == (6, [("cc-by", 1, 2, False), ("cc-by", 4, 2, False)]) and got[3] == (0, [])
    assert got[4][1] == [("copyright", 0, 8, True), ("reserved", 5, 3, False)]
    assert got[5][1] == [("gpl", 1, 3, False), ("gpl-3.0", 0, 6, True)]
    assert got[6] == (1, []) and got[7] == (2, []) and ("cc-by-4.0", 0, 6, True) in got[8][1]
    assert got[9] == (4, []) and got[10][1] == [("cc-by-4.0", 0, 8, True)]


def test_changed_licences_are_not_whole_ones(spark, tmp_path):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal
    in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
    the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
    OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    plain = lambda *names: re.sub(r"<<var;words=1-20>>", "the Example Project", re.sub(r"<<(begin|end)Optional>>", "", "".join(getattr(license_templates, n) for n in names)))
    texts = [mit, mit.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED"),
             plain("BSD_CONDITIONS", "BSD_DISCLAIMER"), plain("BSD_CONDITIONS", "BSD_NAMES", "BSD_DISCLAIMER"), plain("BSD_CONDITIONS")]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.labels, r.score) for r in queries.license_notices(spark, str(tmp_path)).collect()}
    assert got == {0: ("mit-opening,mit-text", 1.0), 1: ("mit-opening", 0.5), 2: ("bsd-2-clause,bsd-opening", 1.0),
                   3: ("bsd-3-clause,bsd-opening", 1.0), 4: ("bsd-opening", 0.5)}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 24)).astype(np.float32))]
    rows += [(2000 + i, rows[0][1]) for i in range(60)] + [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [None] * 24), (3004, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect()
    kept = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows if i < 3000}
    ids, data = np.array(list(kept)), np.stack(list(kept.values()))
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
        assert math.isclose(r.score, float(kept[r.query_id] @ kept[r.vec_id]), rel_tol=1e-12, abs_tol=1e-12)
    assert set(found) == {i for i in kept if i % 20 == 0}
    hits = 0
    for q, near in found.items():
        scores = (data * kept[q]).sum(axis=1)
        want = [i for i in ids[np.lexsort((ids, -scores))] if i != q][:20]
        hits += len(set(want) & set(near.values()))
        assert sorted(near) == list(range(1, 21))
    assert hits >= 0.9 * 20 * len(found)
    assert list(found[0].values())[:20] == list(range(2000, 2020))
    equal = spark.createDataFrame([(0, [1.0, 0.0, 0.0])] + [(i, [1.0, float(i), 0.5]) for i in range(300, 0, -1)], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in nearest_vectors(equal, equal.where("vec_id = 0")).orderBy("rank").collect()] == list(range(1, 21))
    few = vectors.where("vec_id < 5")
    assert nearest_vectors(few, few).count() == 20


def test_nearest_vectors_broadcast_no_stored_table(spark):
    vectors = spark.range(200).selectExpr("id AS vec_id", "array(float(id + 1), float(1), float(id % 7)) AS embedding")
    plan = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("BuildRight" in line for line in joins if "BroadcastHashJoin" in line)
    assert [line.split("Join")[0].split()[-1] for line in joins].count("BroadcastHash") == 2  # the two lists of blocks


def test_page_parts_that_stand_in_odd_places():
    assert visible_text("<html><head><title>t</title><meta charset=x><h1>Top</h1><p>text") == "Top\n\ntext"
    assert visible_text("<head><title>t</title>\n<script>s</script> plain <b>text</b>") == "plain text"
    assert visible_text("<table><tr>loose<h2>Head</h2><td>a<td>b<tr><td>c</table>") == "loose\n\nHead\n\na  b\nc"
    assert visible_text("<p>x <svg><title>no</title><desc>no</desc><text>one</text><text>two</text></svg><math><mi>y</mi></math><p><textarea>a\nb</textarea>") == "x\none\ntwo\ny\n\na\nb"


def test_preformatted_text_and_spanning_cells():
    assert visible_text("<p>x<pre>\n<b><i><span>def</span></i></b> f():\n    return  1\n\n\tend\n</pre>y") == "x\n\ndef f():\n    return  1\n\n\tend\n\ny"
    table = "<table><tr><td colspan=2>wide<td>c<tr><td rowspan=2>a<td>b<td>c2<tr><td colspan=x>d<td>e</table>"
    assert visible_text(table) == "wide  c\na  b  c2\n   d  e"
    assert visible_text("<table><tr><td colspan=2>a long heading<td>z<tr><td>a<td>b<td>c</table>") == "a long heading  z\na  b            c"


def test_deeply_nested_pages_take_time_in_proportion():
    start = time.time()
    assert visible_text("<div>a" * 100_000) == "\n".join("a" * 100_000)
    assert visible_text("<div>" * 100_000 + "deep") == "deep"
    assert time.time() - start < 30


def test_page_layout(spark):
    page = "<title>t</title><style>p{}</style><p>One <b>two</b>\n three<p hidden>no<p>a<br>b<ul><li>x<li>y<ol start=3><li>z</ol></ul><table><tr><th>Name<th>Age<tr><td>Al<td>5<tr><td>Barbara<td>44</table>&lt;end&gt;"
    assert visible_text(page) == "One two three\n\na\nb\n\n- x\n- y\n  3. z\n\nName     Age\nAl       5\nBarbara  44\n\n<end>"
    rows = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, "<div>" * 5000 + "deep", "old"), (4, "</p></td>a<td>b", "old")], "page_id long, html string, text string")
    assert [r.text for r in page_texts(rows).orderBy("page_id").collect()] == ["", "", "deep", "a\nb"]
