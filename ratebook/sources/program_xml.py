"""Read program documents element by element, however deep they nest.

Spark has no recursive type, and a schema as deep as the deepest program makes plans that
grow with it. So each task streams a document through an XML reader that keeps only the way
from the root to the current element, and writes every element as one flat row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook.sources.members import ROLE_PROGRAM, member_text

EXPORT, CATEGORY, INPUT, ALGORITHM, DEPENDENCY, QUALIFIER, STEP = "export", "category", "input", "algorithm", "dependency", "qualifier", "step"
UNREADABLE = "unreadable"

#: What an element is, by its parent and its own tag. All others are passed over with what they hold.
ELEMENTS = {
    ("", "export"): EXPORT,
    (EXPORT, "schema"): "schema", ("schema", "categories"): "categories", ("categories", "c"): CATEGORY,
    ("schema", "inputs"): "inputs", ("inputs", "iv"): INPUT,
    (EXPORT, "seq"): "sequence", ("sequence", "item"): ALGORITHM,
    (ALGORITHM, "d"): DEPENDENCY, (DEPENDENCY, "d"): DEPENDENCY,
    (ALGORITHM, "i"): STEP, (DEPENDENCY, "i"): STEP, (DEPENDENCY, "q"): QUALIFIER,
}
FLAT = {EXPORT, CATEGORY, INPUT, ALGORITHM, DEPENDENCY, QUALIFIER, STEP}

SCHEMA = "package_id string, member_path string, kind string, path string, parent_path string, parent_kind string, depth int, pos int, attributes map<string, string>"
ARROW_SCHEMA = pa.schema(
    [(n, pa.string()) for n in ("package_id", "member_path", "kind", "path", "parent_path", "parent_kind")]
    + [("depth", pa.int32()), ("pos", pa.int32()), ("attributes", pa.map_(pa.string(), pa.string()))]
)
CHUNK, ROWS = 1 << 18, 5_000
ROOT = re.compile(r"(<\?xml[^>]*\?>)?\s*(<!--.*?-->\s*)*<export(?=[\s/>])", re.DOTALL)


class _Reader:
    """Collects rows while a document streams by. A frame holds kind, path, depth and the children counted so far."""

    def __init__(self, package: str, member: str) -> None:
        self.own, self.rows = (package, member), []
        self.stack: list[tuple[str | None, str, int, dict[str, int]]] = [("", "", 0, {})]
        self.sequence: dict[str, str] = {}

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        parent, parent_path, depth, counts = self.stack[-1]
        kind = ELEMENTS.get((parent, tag)) if parent is not None else None
        if kind is None:
            self.stack.append((None, "", 0, {}))
            return
        pos = counts[kind] = counts.get(kind, -1) + 1
        path = ""
        if kind == "sequence":
            path, self.sequence = str(pos), {f"seq.{k}": v for k, v in attributes.items()}
        elif kind == ALGORITHM:
            path, attributes = f"{parent_path}.{pos}" if pos else parent_path, attributes | self.sequence
        elif kind == DEPENDENCY:
            path, depth = f"{parent_path}/{pos}", depth + 1
        if kind in FLAT:
            self.rows.append((*self.own, kind, path, parent_path, parent, depth, pos, list(attributes.items())))
        # A repeated container goes on counting where the one before it stopped.
        self.stack.append((kind, path, depth, counts.setdefault(f"in {kind}", {}) if kind in ("schema", "categories", "inputs") else {}))

    def end(self, tag: str) -> None:
        self.stack.pop()


def _is_program(data: str) -> bool:
    """Whether a text is a whole, well-formed export document."""
    if not ROOT.match(data):
        return False
    parser = expat.ParserCreate("utf-8")
    try:
        parser.Parse(data.encode(), True)
    except expat.ExpatError:
        return False
    return True


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package, member, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = (text or "").lstrip("\ufeff \t\r\n")
            reader = _Reader(package, member)
            if not _is_program(text):
                reader.rows.append((package, member, UNREADABLE, "", "", "", 0, 0, []))
                text = ""
            parser = expat.ParserCreate("utf-8")
            parser.StartElementHandler, parser.EndElementHandler = reader.start, reader.end
            data = text.encode()
            for at in range(0, len(data) + 1, CHUNK):
                if data:
                    parser.Parse(data[at : at + CHUNK], at + CHUNK > len(data))
                if len(reader.rows) >= ROWS or at + CHUNK > len(data):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*reader.rows), ARROW_SCHEMA)] if reader.rows else [pa.array([], f.type) for f in ARROW_SCHEMA], schema=ARROW_SCHEMA)
                    reader.rows = []


def read_elements(members: DataFrame) -> DataFrame:
    """One row for each element of each package's program, in any depth.

    Returns package_id, member_path, kind, path, parent_path, parent_kind, depth (of
    dependencies, from 1), pos (from 0 among elements of its kind in the same parent) and
    attributes as written, entities decoded. The algorithms' attributes include those of their
    sequence as ``seq.n`` and ``seq.u``. A program that is not a well-formed ``<export>``
    document gives one row of kind ``unreadable`` and leaves the others alone.
    """
    programs = members.filter(members.role == ROLE_PROGRAM)
    return programs.select("package_id", "member_path", member_text(programs).alias("text")).mapInArrow(_elements, SCHEMA)
