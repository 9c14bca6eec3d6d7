import random
from collections import deque

from ratebook.operators.impact import read_before_write, variable_impact

REFERENCES = "package_id string, owner_path string, step_pos int, source string, prefix string, var_id int"


def walked(edges, start):
    """Shortest distances from a variable by breadth-first search."""
    found, queue = {}, deque([(start, 0)])
    while queue:
        at, distance = queue.popleft()
        for a, b in edges:
            if a == at and b not in found:
                found[b] = distance + 1
                queue.append((b, distance + 1))
    return found


def test_impact_equals_a_search(spark):
    rng, rows, edges = random.Random(3), [], {}
    for package in "abcd":
        names = [(rng.choice(["GI", "PC", "GR", "PL"]), n) for n in range(14)]
        for step in range(20):
            reads, writes = rng.sample(names, rng.choice([0, 1, 2])), rng.choice(names)
            rows += [(package, "0", step, "term", *v) for v in reads] + [(package, "0", step, "target", *writes), (package, "0", step, "term", None, None)]
            edges.setdefault(package, set()).update((r, writes) for r in reads)
    chain = [("GI", 0), *(("PC", n) for n in range(1, 70))]
    rows += [row for n, (a, b) in enumerate(zip(chain, chain[1:])) for row in (("long", "0/1", n, "left", *a), ("long", "0/1", n, "target", *b))]
    edges["long"] = set(zip(chain, chain[1:]))
    expected = {
        (package, *source, *affected, distance)
        for package, own in edges.items()
        for source in {a for a, _ in own if a[0] in ("GI", "PL")}
        for affected, distance in walked(own, source).items()
    }
    got = [tuple(r) for r in variable_impact(spark.createDataFrame(rows, REFERENCES)).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_nothing_is_affected(spark):
    rows = [("a", "0", 0, "term", "GI", 1), ("a", "0", 1, "target", "PC", 1)]
    assert variable_impact(spark.createDataFrame(rows, REFERENCES)).collect() == []


def test_variables_read_before_they_are_set(spark):
    algorithms = spark.createDataFrame([("a", "0", 2), ("a", "1", 1), ("a", "2", 2), ("a", "3", None), ("b", "0", 1)], "package_id string, node_path string, sequence_number int")
    uses = [
        ("0", "term", "PC", 1), ("0/4/1", "target", "PC", 1),  # sets it itself, in a dependency
        ("1", "left", "PC", 1), ("1", "left", "PC", 1), ("1/0", "term", "PC", 2), ("3", "target", "PC", 2),  # only later
        ("2", "term", "PC", 1), ("2", "operand", "PC", 9), ("3", "term", "PC", 1),  # level, never, earlier
        ("1", "term", "GC", 5), ("1", "term", None, None), ("0", "target", "GC", 9),
    ]
    rows = [("a", owner, n, *use) for n, (owner, *use) in enumerate(uses)] + [("b", "0", 0, "term", "PC", 1)]
    got = {tuple(r) for r in read_before_write(spark.createDataFrame(rows, REFERENCES), algorithms).collect()}
    assert got == {("a", "1", 1, "later"), ("a", "1", 2, "later"), ("a", "2", 9, "never"), ("b", "0", 1, "never")}
