"""Helpers for reading XML members with ``from_xml``.

Every schema is explicit and all-string: inference would turn ``6.0000``
or ``007`` into numbers. Surrounding spaces in attributes are kept.
Large documents are never parsed in one ``from_xml`` call: repeated
elements are cut out as tags first and parsed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}

COMMENT_RE = r"(?s)<!--.*?-->"


def parse(text: Column, ddl: str) -> Column:
    """``from_xml`` with an all-string schema; bad input sets ``_corrupt_record``."""
    return F.from_xml(text, f"{ddl}, {CORRUPT} string", XML_OPTIONS)


def strip_comments(text: Column) -> Column:
    return F.regexp_replace(text, COMMENT_RE, "")


def tag_pattern(name: str) -> str:
    """A regex for one start or empty-element tag ``<name ...>``.

    Quoted attribute values may hold ``>``; either quote style is accepted.
    """
    return rf"""<{name}(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""


def tags(text: Column, name: str) -> Column:
    """All ``<name ...>`` tags of a document, in document order."""
    return F.regexp_extract_all(text, F.lit(tag_pattern(name)), 0)


def self_closed(tag: Column) -> Column:
    """Turn a start tag into an empty-element tag so it parses alone."""
    return F.regexp_replace(tag, r"/?>$", "/>")


def first_tag(text: Column, name: str) -> Column:
    return F.regexp_extract(text, tag_pattern(name), 0)


def count_openings(text: Column, name: str) -> Column:
    """Occurrences of ``<name`` followed by a space, ``/`` or ``>``."""
    return F.regexp_count(text, F.lit(rf"<{name}(?=[\s/>])"))


def attribute_pairs(tag: Column) -> Column:
    """The attributes of one tag as ``array<struct<name, value>>`` in document order.

    Values are returned as written (entities not decoded).
    """
    pairs = F.regexp_extract_all(tag, F.lit(r"""([A-Za-z_][\w.:-]*)\s*=\s*("[^"]*"|'[^']*')"""), 0)
    return F.transform(
        pairs,
        lambda p: F.struct(
            F.regexp_extract(p, r"^([A-Za-z_][\w.:-]*)", 1).alias("name"),
            F.regexp_extract(p, r"""=\s*["']((?s).*)["']$""", 1).alias("value"),
        ),
    )


def escape_attr(value: Column) -> Column:
    """Escape text for use inside a double-quoted XML attribute."""
    s = F.regexp_replace(value, "&", "&amp;")
    s = F.regexp_replace(s, "<", "&lt;")
    s = F.regexp_replace(s, ">", "&gt;")
    s = F.regexp_replace(s, '"', "&quot;")
    return s
