"""Package inbox: find package files, unpack archives, open releases.

A package file (``.srp``) is a ZIP archive. A release (a name containing
``_REL_``) is a ZIP of packages. Archives are unpacked on the executors with
``mapInArrow`` and the standard ``zipfile`` module; nothing is staged on a
local disk and member names are never used as local paths.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratebook.functions.names import glob_to_regex, last_path_element
from ratebook.sources import zip_aes

INBOX_SCHEMA = "file_id bigint, path string, file_name string, arrived_at timestamp, size_bytes bigint, content binary"

MEMBER_SCHEMA = "package_id string, entry int, member_path string, size bigint, error string, content binary"

RELEASE_MARK = "_REL_"

# Rows per Arrow batch returned by the unpacker; keeps batches small when
# members are large.
_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """The inbox listing as a table (one row per file, with its bytes)."""
    return spark.read.schema(INBOX_SCHEMA).parquet(path)


def read_inbox_folder(spark: SparkSession, root: str, glob: str = "*.[sS][rR][pP]") -> DataFrame:
    """An inbox folder read recursively as files; a missing root gives no rows."""
    try:
        raw = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .load(root)
        )
    except AnalysisException:
        return spark.createDataFrame([], INBOX_SCHEMA)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path"),
        last_path_element(F.col("path")).alias("file_name"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("length").alias("size_bytes"),
        F.col("content"),
    )


def scan_packages(inbox: DataFrame, glob: str | None = None) -> DataFrame:
    """Inbox files that are packages or releases.

    By default a package is a file whose name ends in ``.srp`` in any case;
    a custom glob is matched against the file name as given. ``is_release``
    is true when the name contains ``_REL_`` (case-sensitive).
    """
    if glob is None:
        match = F.lower(F.col("file_name")).endswith(".srp")
    else:
        match = F.col("file_name").rlike(glob_to_regex(glob))
    return inbox.filter(match).withColumn("is_release", F.col("file_name").contains(RELEASE_MARK))


def _unpack_archive(package_id: str, blob: bytes | None, password: bytes | None, max_member_bytes: int, repeats: bool):
    """Yield (package_id, entry, member_path, size, error, content) for one archive."""
    if blob is None:
        yield (package_id, None, None, None, "no content", None)
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(blob))
        infos = archive.infolist()
    except Exception as exc:  # not a ZIP, truncated directory, ...
        yield (package_id, None, None, None, f"bad_archive: {type(exc).__name__}: {exc}", None)
        return
    last = {info.filename: entry for entry, info in enumerate(infos)}
    for entry, info in enumerate(infos):
        if info.is_dir() or not (repeats or last[info.filename] == entry):
            continue
        if info.file_size > max_member_bytes:
            yield (package_id, entry, info.filename, info.file_size, "member too large", None)
            continue
        try:
            data = zip_aes.read_entry(blob, info, password) if info.compress_type == zip_aes.METHOD else archive.read(info, pwd=password)
            yield (package_id, entry, info.filename, len(data), None, data)
        except Exception as exc:  # bad CRC, wrong password, unsupported method
            yield (package_id, entry, info.filename, info.file_size, f"bad_member: {type(exc).__name__}: {exc}", None)


def _unpacker(password: str | None, max_member_bytes: int, repeats: bool):
    # Ship this module's code with the task so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(zip_aes)
    pwd = password.encode("utf-8") if password else None
    schema = pa.schema(
        [
            ("package_id", pa.string()),
            ("entry", pa.int32()),
            ("member_path", pa.string()),
            ("size", pa.int64()),
            ("error", pa.string()),
            ("content", pa.binary()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cols: list[list] = [[] for _ in schema]
        held = 0
        for batch in batches:
            for pid, blob in zip(batch.column("package_id"), batch.column("content")):  # one archive at a time leaves Arrow's memory
                for row in _unpack_archive(pid.as_py(), blob.as_py(), pwd, max_member_bytes, repeats):
                    for c, v in zip(cols, row):
                        c.append(v)
                    held += len(row[-1] or b"")
                    if len(cols[0]) >= _BATCH_ROWS or held >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
                        cols = [[] for _ in schema]
                        held = 0
        if cols[0]:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)

    return run


def unpack_packages(
    packages: DataFrame,
    password: str | None = None,
    id_col: str = "package_id",
    max_member_bytes: int = (1 << 31) - 1,
    repeats: bool = True,
) -> DataFrame:
    """One row per file inside each archive.

    ``packages`` needs an id column (``package_id`` by default, else ``path``)
    and ``content``. Folders give no rows. An archive that cannot be opened
    gives one row with a null ``member_path`` and an ``error``; a damaged
    entry of a readable archive gives a row with that entry's error. ``entry``
    is the place among all entries, folders counted. Entries may be protected
    with AES or the traditional ZIP encryption; a wrong password is an error of
    that entry. Without ``repeats`` only the last entry of each path counts.
    """
    if id_col not in packages.columns:
        id_col = "path"
    src = packages.select(F.col(id_col).alias("package_id"), F.col("content"))
    return src.mapInArrow(_unpacker(password, max_member_bytes, repeats), MEMBER_SCHEMA)


def open_packages(packages: DataFrame, password: str | None = None) -> DataFrame:
    """Size and digest of every file in each archive: file_id, entry, member_path, size, sha256, error.

    Releases count as archives. A file that can't be read, and an archive that can't be opened, has
    an ``error`` instead of a digest.
    """
    opened = unpack_packages(packages.select(F.col("file_id").cast("string").alias("package_id"), "content"), password)
    return opened.select(F.col("package_id").cast("bigint").alias("file_id"), "entry", "member_path", "size", F.sha2("content", 256).alias("sha256"), "error")


def explode_releases(packages: DataFrame, password: str | None = None) -> DataFrame:
    """Regular packages plus the packages inside each readable release.

    A release entry whose name ends in ``.srp`` in any case, at any folder
    depth, becomes a package with id ``<release path>!<entry path>``; the last of
    equal paths counts. Nested
    packages are not opened further. A damaged entry keeps its row with null
    content, so it is rejected later as a bad archive rather than lost.

    Returns package_id, release_path, inner_path, file_name, size_bytes, content.
    """
    regular = packages.filter(~F.col("is_release")).select(
        F.col("path").alias("package_id"),
        F.lit(None).cast("string").alias("release_path"),
        F.lit(None).cast("string").alias("inner_path"),
        F.col("file_name"),
        F.col("size_bytes"),
        F.col("content"),
    )
    releases = packages.filter(F.col("is_release")).select(F.col("path").alias("package_id"), "content")
    entries = unpack_packages(releases, password, repeats=False).filter(
        F.col("member_path").isNotNull() & F.lower(F.col("member_path")).endswith(".srp")
    )
    nested = entries.select(
        F.concat_ws("!", "package_id", "member_path").alias("package_id"),
        F.col("package_id").alias("release_path"),
        F.col("member_path").alias("inner_path"),
        last_path_element(F.col("member_path")).alias("file_name"),
        F.col("size").alias("size_bytes"),
        F.col("content"),
    )
    return regular.unionByName(nested)


def unreadable_releases(packages: DataFrame, password: str | None = None) -> DataFrame:
    """Releases that cannot be opened: (package_id, error)."""
    releases = packages.filter(F.col("is_release")).select(F.col("path").alias("package_id"), "content")
    return (
        unpack_packages(releases, password)
        .filter(F.col("member_path").isNull())
        .select("package_id", "error")
    )


def assign_unique_names(nested: DataFrame, taken: DataFrame) -> DataFrame:
    """A unique staging name for every package taken out of a release.

    Within each file name, in package_id order, a package gets
    ``extracted_<file_name>`` if free, else ``extracted_<k>_<file_name>`` with
    the smallest free k >= 1; names in ``taken`` (column ``name``) and names
    given earlier count as taken. Works per file name with joins, so no
    group is ever collected.
    """
    pk = nested.select("package_id", "file_name")
    w = Window.partitionBy("file_name").orderBy("package_id")
    ranked = pk.withColumn("j", F.row_number().over(w) - 1)
    groups = ranked.groupBy("file_name").agg(F.count("*").alias("n"))

    # A taken name can block candidate k of group g: 'extracted_<g>' is k=0,
    # 'extracted_<k>_<g>' is k>=1.
    t = taken.select(F.col("name"))
    body = F.regexp_extract("name", r"^extracted_(.*)$", 1)
    as_zero = t.filter(F.col("name").startswith("extracted_")).select(body.alias("file_name"), F.lit(0).alias("k"))
    num = F.regexp_extract("name", r"^extracted_([0-9]+)_(.*)$", 1)
    rest = F.regexp_extract("name", r"^extracted_([0-9]+)_(.*)$", 2)
    as_k = t.filter(F.col("name").rlike(r"^extracted_[0-9]+_")).select(
        rest.alias("file_name"), num.try_cast("int").alias("k")
    ).filter(F.col("k") >= 1)
    # The first package named '<k>_<g>' takes 'extracted_<k>_<g>' too.
    given = groups.filter(F.col("file_name").rlike(r"^[1-9][0-9]*_")).select(
        F.regexp_extract("file_name", r"^[0-9]+_(.*)$", 1).alias("file_name"),
        F.regexp_extract("file_name", r"^([0-9]+)_", 1).try_cast("int").alias("k"),
    )
    blocked = as_zero.unionByName(as_k).unionByName(given).join(groups.select("file_name"), "file_name", "left_semi").distinct()
    blocked_n = blocked.groupBy("file_name").agg(F.count("*").alias("b"))

    sized = groups.join(blocked_n, "file_name", "left").withColumn("b", F.coalesce("b", F.lit(0)))
    cands = sized.select("file_name", F.explode(F.sequence(F.lit(0), F.col("n") + F.col("b") - 1)).alias("k"))
    free = cands.join(blocked, ["file_name", "k"], "left_anti")
    free = free.withColumn("j", F.row_number().over(Window.partitionBy("file_name").orderBy("k")) - 1)
    named = ranked.join(free, ["file_name", "j"]).select(
        "package_id",
        "file_name",
        F.when(F.col("k") == 0, F.concat(F.lit("extracted_"), "file_name"))
        .otherwise(F.concat(F.lit("extracted_"), F.col("k").cast("string"), F.lit("_"), "file_name"))
        .alias("unique_name"),
    )
    return named


def batch_folder_files(inbox: DataFrame, depth: int = 3) -> DataFrame:
    """Files directly in a batch folder: paths of exactly ``depth`` elements."""
    return inbox.filter(F.size(F.split("path", "/")) == depth)


def unprocessed_packages(inbox: DataFrame, marks: DataFrame, suffix: str = ".version_processed", depth: int = 3) -> DataFrame:
    """Packages the version export has not handled yet.

    Candidates are files directly in a batch folder whose name ends in
    lower-case ``.srp`` and is not a release. A package is done when the
    ledger holds ``<path><suffix>``; markers of missing files change nothing.
    """
    cands = batch_folder_files(inbox, depth).filter(
        F.col("file_name").endswith(".srp") & ~F.col("file_name").contains(RELEASE_MARK)
    )
    done = marks.select(F.col("marker_path"))
    return cands.join(done, F.concat(cands["path"], F.lit(suffix)) == done["marker_path"], "left_anti")


def stale_markers(inbox: DataFrame, marks: DataFrame, suffix: str = ".version_processed") -> DataFrame:
    """Ledger markers that no longer guard a package.

    A marker is stale when its path does not end in ``suffix`` (``bad_suffix``)
    or names an inbox path that is gone (``missing_package``). Stale markers
    are harmless to the export but grow the ledger; this lists them for
    clean-up. One row per stale marker: mark_id, marker_path, package_path,
    created_at, reason.
    """
    has_suffix = F.col("marker_path").endswith(suffix)
    pkg = F.when(has_suffix, F.expr(f"substring(marker_path, 1, length(marker_path) - {len(suffix)})"))
    m = marks.select("mark_id", "marker_path", pkg.alias("package_path"), "created_at")
    paths = inbox.select(F.col("path").alias("package_path")).distinct()
    missing = m.filter(F.col("package_path").isNotNull()).join(paths, "package_path", "left_anti")
    return (
        m.filter(F.col("package_path").isNull()).withColumn("reason", F.lit("bad_suffix"))
        .unionByName(missing.withColumn("reason", F.lit("missing_package")))
        .select("mark_id", "marker_path", "package_path", "created_at", "reason")
    )
