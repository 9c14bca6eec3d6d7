"""Column expressions for package names, table names and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_srp(name: Column) -> Column:
    """The name without a final ``.srp`` in any case."""
    return F.regexp_replace(name, r"(?i)\.srp$", "")


def last_path_element(path: Column) -> Column:
    return F.try_element_at(F.split(path, "/"), F.lit(-1))


def path_depth(path: Column) -> Column:
    """Number of folders above a member: ``a.xml`` is 0, ``x/a.xml`` is 1."""
    return F.size(F.split(path, "/")) - 1


def package_context(name: Column) -> Column:
    """Carrier, line, program and version from a package or folder name.

    The name is stripped of ``.srp`` and split on ``_``. When at least five
    fields remain and the last five are non-empty, they are read as carrier,
    line, schema (ignored), program and version; any prefix such as
    ``extracted_`` or ``extracted_<k>_`` is skipped. Otherwise all four
    fields are empty strings.
    """
    parts = F.split(strip_srp(name), "_", -1)
    last5 = [F.try_element_at(parts, F.lit(-i)) for i in range(5, 0, -1)]
    ok = F.size(parts) >= 5
    for p in last5:
        ok = ok & F.coalesce(p != "", F.lit(False))

    def pick(i: int) -> Column:
        return F.when(ok, last5[i]).otherwise(F.lit(""))

    return F.struct(
        pick(0).alias("carrier"),
        pick(1).alias("line"),
        pick(3).alias("program"),
        pick(4).alias("version"),
    )


def normalize_table_name(desc: Column) -> Column:
    """A safe table name from an index description.

    In order: lower case; every character outside ``[a-z0-9_]`` becomes
    ``_``; ``table_`` before a leading digit; runs of ``_`` collapse to one;
    ``_`` trimmed at both ends. ``2024 Base-Rate (%)`` gives
    ``table_2024_base_rate`` and ``_1a`` gives ``1a``.
    """
    s = F.regexp_replace(F.lower(desc), r"[^a-z0-9_]", "_")
    s = F.when(s.rlike(r"^[0-9]"), F.concat(F.lit("table_"), s)).otherwise(s)
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``) to an anchored regex."""
    out = ["^"]
    i = 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = glob[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append("\\" + c if not c.isalnum() else c)
        i += 1
    out.append("$")
    return "".join(out)
