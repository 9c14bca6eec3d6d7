"""Package headers: who built which program version, and when.

``header.xml`` holds ``env/module_request`` (program and build attributes)
and ``env/param/idn_user`` (the builder). Creation stamps may be an
attribute or a child element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook.functions import xml
from ratebook.functions.dates import header_bucket_day, iso_day_prefix
from ratebook.sources.members import ROLE_HEADER, first_of_role, member_text

# module_request attributes, in the order of the header record.
HEADER_FIELDS = [
    "schema", "prog_key", "build_type", "location", "carrier_id", "carrier_name", "line_id", "line_desc",
    "schema_id", "program_id", "program_name", "version_desc", "program_version", "parent_company", "notes",
    "date_created_split", "date_created",
]
# Fields that stay null when missing; all others default to ''.
NULLABLE_FIELDS = {"schema", "notes", "date_created", "date_created_split"}
# Attribute names differing from the field name.
ATTRIBUTE_OF = {"prog_key": "pk"}
USER_FIELDS = [("user_name", "user_name"), ("full_name", "fullname"), ("email_address", "email_address")]

_ATTRS = [ATTRIBUTE_OF.get(f, f) for f in HEADER_FIELDS]
HEADER_DDL = (
    "param struct<idn_user: array<struct<_user_name: string, _fullname: string, _email_address: string>>>, "
    "module_request struct<"
    + ", ".join(f"_{a}: string" for a in _ATTRS)
    + ", date_created: string, date_created_split: string>"
)

SRP_HEADER_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in HEADER_FIELDS])
SRP_USER_TYPE = T.StructType([T.StructField(f, T.StringType()) for f, _ in USER_FIELDS])


def parse_headers(members: DataFrame) -> DataFrame:
    """Parse each package's header member.

    Returns package_id, member_path, ``h`` (the parsed struct), ``ok`` (it
    parsed) and ``attrs`` (module_request attributes in document order).
    """
    rows = first_of_role(members, ROLE_HEADER)
    text = member_text(rows)
    parsed = rows.select(
        "package_id",
        "member_path",
        xml.parse(text, HEADER_DDL).alias("h"),
        xml.attribute_pairs(xml.first_tag(text, "module_request")).alias("attrs"),
    )
    return parsed.withColumn("ok", F.col("h.module_request").isNotNull() & F.col(f"h.{xml.CORRUPT}").isNull())


def _field(h: str, name: str) -> Column:
    attr = ATTRIBUTE_OF.get(name, name)
    value = F.col(f"{h}.module_request._{attr}")
    if name in ("date_created", "date_created_split"):
        value = F.coalesce(value, F.col(f"{h}.module_request.{name}"))
    if name in NULLABLE_FIELDS:
        return value
    return F.coalesce(value, F.lit(""))


def read_headers(members: DataFrame) -> DataFrame:
    """One row per package whose header parses, with every header field.

    Missing fields are ``''`` except schema, notes, date_created and
    date_created_split, which stay null. User fields come from the first
    ``idn_user``. Values keep surrounding spaces; entities are decoded.
    Also carries ``attrs`` for the bucket-date fallback.
    """
    p = parse_headers(members).filter("ok")
    user = F.try_element_at(F.col("h.param.idn_user"), F.lit(1))
    cols = [F.col("package_id")]
    cols += [_field("h", f).alias(f) for f in HEADER_FIELDS]
    cols += [F.coalesce(user[f"_{a}"], F.lit("")).alias(n) for n, a in USER_FIELDS]
    cols += [F.col("attrs"), F.col("h.module_request.date_created").alias("_child_date_created")]
    return p.select(*cols)


def header_records(headers: DataFrame) -> DataFrame:
    """(package_id, srp_header struct, srpuser struct) from ``read_headers``."""
    return headers.select(
        "package_id",
        F.struct(*[F.col(f) for f in HEADER_FIELDS]).alias("srp_header"),
        F.struct(*[F.col(n) for n, _ in USER_FIELDS]).alias("srpuser"),
    )


def header_bucket_date(headers: DataFrame) -> DataFrame:
    """The archive date of each package, with its source.

    ``date_created`` cut at the first ``_`` and read as 12-hour, then 24-hour
    US time (source ``date_created``); else the first header field, in
    attribute order and then child elements, whose name contains ``date``
    and whose value starts with a ``yyyy-MM-dd`` date (source ``fallback``);
    else null with source ``none``.
    """
    primary = header_bucket_day(F.col("date_created"))
    child = F.when(
        F.col("_child_date_created").isNotNull(),
        F.array(F.struct(F.lit("date_created").alias("name"), F.col("_child_date_created").alias("value"))),
    ).otherwise(F.array().cast("array<struct<name:string,value:string>>"))
    fields = F.concat(F.coalesce(F.col("attrs"), F.array().cast("array<struct<name:string,value:string>>")), child)
    dated = F.filter(fields, lambda f: f["name"].contains("date") & iso_day_prefix(f["value"]).isNotNull())
    fallback = iso_day_prefix(F.try_element_at(dated, F.lit(1))["value"])
    return headers.select(
        "package_id",
        F.coalesce(primary, fallback).alias("bucket_date"),
        F.when(primary.isNotNull(), F.lit("date_created"))
        .when(fallback.isNotNull(), F.lit("fallback"))
        .otherwise(F.lit("none"))
        .alias("source"),
    )


def _leaves(col: Column, dtype: T.DataType, path: Column) -> Column:
    """array<struct<path, value>> of every leaf under ``col``."""
    if isinstance(dtype, T.StructType):
        parts = [
            _leaves(col[f.name], f.dataType, F.concat(path, F.lit("." + f.name)) if path is not None else F.lit(f.name))
            for f in dtype.fields
        ]
        return F.concat(*parts) if len(parts) > 1 else parts[0]
    if isinstance(dtype, T.ArrayType):
        inner = F.transform(
            F.coalesce(col, F.array().cast(dtype)),
            lambda x, i: _leaves(x, dtype.elementType, F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))),
        )
        return F.flatten(inner)
    return F.array(F.struct(path.alias("path"), col.cast("string").alias("value")))


def flatten_metadata(records: DataFrame, id_col: str = "package_id") -> DataFrame:
    """One (id, path, value) row per leaf of every other column.

    Paths join field names with ``.`` and list elements as ``[i]`` from 0.
    Null leaves give a row with a null value; empty lists give no row.
    """
    fields = [f for f in records.schema.fields if f.name != id_col]
    arr = F.concat(*[_leaves(F.col(f.name), f.dataType, F.lit(f.name)) for f in fields]) if len(fields) > 1 else _leaves(
        F.col(fields[0].name), fields[0].dataType, F.lit(fields[0].name)
    )
    return records.select(F.col(id_col), F.inline(arr))


def form_encode(value: Column) -> Column:
    """URL form encoding: space as ``+``, ``~`` kept, ``*`` encoded."""
    enc = F.url_encode(value)
    return F.replace(F.replace(enc, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def object_tags(records: DataFrame, keys: list[str], id_col: str = "package_id", max_keys: int = 10, max_len: int = 256) -> DataFrame:
    """The tag string stored with each archived object.

    Only the first ``max_keys`` keys count. A key matches a flattened path
    exactly or, failing that, a path's last element; values are cut to
    ``max_len`` characters and missing or null values are ``''``. Pairs are
    form-encoded and joined with ``&`` in key order.
    """
    keys = list(keys)[:max_keys]
    fields = [f for f in records.schema.fields if f.name != id_col]
    arr = F.concat(*[_leaves(F.col(f.name), f.dataType, F.lit(f.name)) for f in fields]) if len(fields) > 1 else _leaves(
        F.col(fields[0].name), fields[0].dataType, F.lit(fields[0].name)
    )
    df = records.select(F.col(id_col), arr.alias("_leaves"))
    pairs = []
    for k in keys:
        exact = F.filter(F.col("_leaves"), lambda p: p["path"] == F.lit(k))
        leaf = F.filter(
            F.col("_leaves"),
            lambda p: F.regexp_replace(F.element_at(F.split(p["path"], r"\."), -1), r"\[[0-9]+\]$", "") == F.lit(k),
        )
        hit = F.when(F.size(exact) > 0, F.try_element_at(exact, F.lit(1))).otherwise(F.try_element_at(leaf, F.lit(1)))
        value = F.coalesce(F.substring(hit["value"], 1, max_len), F.lit(""))
        pairs.append(F.concat(form_encode(F.lit(k)), F.lit("="), form_encode(value)))
    tags = F.concat_ws("&", *pairs) if pairs else F.lit("")
    return df.select(F.col(id_col), tags.alias("tags"))
