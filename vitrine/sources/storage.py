"""Warehouse storage: materialised intermediates, published tables and sinks.

A table is a list of Parquet folders: a snapshot and what was appended to it
since. A folder is written first and then published by a new manifest, a small
file that names the folders of every table of the warehouse. A reader never sees
a half-written table, tables published together change together, and a commit
that is run again is never appended twice.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vitrine.session import scratch_path

MANIFESTS = "_manifests"
READERS = "_readers"
#: Folders and manifests written by this process, the only ones that it may delete.
_WRITTEN: set[str] = set()
#: Codec for tables full of identifiers: their hexadecimal digits take half the room of Spark's default.
ID_CODEC = "zstd"


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder in the shared checkpoint area and read it back.

    Cuts lineage (so a lost executor does not recompute the whole upstream
    plan, and nondeterministic steps are fixed once), while keeping column
    pruning and filter pushdown for later readers.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.parquet(path)


def materialize_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """As ``materialize``, with the rows dealt into ``buckets`` by ``key`` and sorted by it.

    Tables with as many buckets on the same key are joined on it, or grouped by it, without a
    shuffle. Spark knows the buckets from its catalog, where the table has its folder's name.
    """
    path = scratch_path(df.sparkSession, name)
    table = re.sub(r"\W", "_", path.rsplit("/", 1)[-1])
    (df.repartition(buckets, key).write.format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    return df.sparkSession.table(table)


def _hadoop_fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Time of change, bytes and number of files of a folder or file: other data, other numbers."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return 0, 0, 0
    content = fs.getContentSummary(hpath)
    return fs.getFileStatus(hpath).getModificationTime(), content.getLength(), content.getFileCount()


def _read_line(spark: SparkSession, path: str) -> str:
    java = spark.sparkContext._jvm.java.io
    fs, hpath = _hadoop_fs(spark, path)
    reader = java.BufferedReader(java.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def _write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a small file that is whole or absent; fails when it exists."""
    fs, written = _hadoop_fs(spark, f"{path}-{uuid.uuid4().hex}.tmp")
    out = fs.create(written, True)
    try:
        out.write(bytearray((line + "\n").encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(written, _hadoop_fs(spark, path)[1]):
        raise RuntimeError(f"{path} was written by another process at the same time")


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none when it does not exist."""
    fs, hpath = _hadoop_fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def versions(spark: SparkSession, location: str) -> list[int]:
    """Numbers of the published versions of a warehouse that still exist, the newest last."""
    return sorted(int(name) for name in folder_names(spark, f"{location.rstrip('/')}/{MANIFESTS}") if name.isdigit())


def _manifest(spark: SparkSession, location: str, number: int) -> dict[str, list[str]]:
    return json.loads(_read_line(spark, f"{location.rstrip('/')}/{MANIFESTS}/{number}"))


def _newest_manifest(spark: SparkSession, location: str) -> tuple[int, dict[str, list[str]]]:
    """Number of the newest manifest and the folders of each table; 0 and none without one."""
    numbers = versions(spark, location)
    return (numbers[-1], _manifest(spark, location, numbers[-1])) if numbers else (0, {})


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}"


def current_folders(spark: SparkSession, location: str, table: str, version: int | None = None) -> list[str]:
    """Names of the published folders of ``table``, its snapshot first; none when it is not published."""
    manifest = _manifest(spark, location, version) if version else _newest_manifest(spark, location)[1]
    return manifest.get(table, [])


def write_snapshot(df: DataFrame, location: str, table: str, snapshot: str | None = None, by: str | None = None) -> str:
    """Write ``df`` as a snapshot of ``table`` that no reader sees yet; the name of its folder.

    With ``by`` it has a folder inside for each value of that column.

    A replay with the same ``snapshot`` rewrites the same folder, which makes a
    retried step idempotent.
    """
    name = snapshot or f"snapshot-{uuid.uuid4().hex}"
    _WRITTEN.add(f"{table_path(location, table)}/{name}")
    df.write.mode("overwrite").parquet(f"{table_path(location, table)}/{name}", partitionBy=by, compression=ID_CODEC)
    return name


def publish_snapshots(spark: SparkSession, location: str, snapshots: dict[str, str | list[str]],
                      appended: dict[str, str] | None = None) -> int:
    """Make written folders current, all at the same moment; the number of the new version.

    Each of ``snapshots`` (table to its folder or folders) replaces its table, each of
    ``appended`` is added to what its table holds. The manifest appears under its
    number by a rename, so it is whole or absent. A warehouse has one writer at a
    time; older snapshots stay for running readers until ``clean_up``.
    """
    number, current = _newest_manifest(spark, location)
    tables = current | {table: [names] if isinstance(names, str) else names for table, names in snapshots.items()}
    for table, name in (appended or {}).items():
        tables[table] = [*tables.get(table, []), name]
    path = f"{location.rstrip('/')}/{MANIFESTS}/{number + 1}"
    _write_line(spark, path, json.dumps(tables))
    _WRITTEN.add(path)
    return number + 1


class OpenVersion:
    """A published version that a reader uses: ``clean_up`` keeps its data until ``close``."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None) -> None:
        self.spark, self.location = spark, location
        self.version = version or versions(spark, location)[-1]
        self._notice = f"{location.rstrip('/')}/{READERS}/{uuid.uuid4().hex}"
        _write_line(spark, self._notice, str(self.version))

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.location, table, version=self.version)

    def close(self) -> None:
        fs, notice = _hadoop_fs(self.spark, self._notice)
        fs.delete(notice, False)

    def __enter__(self) -> OpenVersion:
        return self

    def __exit__(self, *_error) -> None:
        self.close()


def clean_up(spark: SparkSession, location: str, keep: int = 3) -> list[int]:
    """Delete outdated versions of a warehouse; the numbers of those deleted.

    The latest ``keep`` versions stay, and those that an open reader uses. Versions share folders, so
    a folder goes once no version left needs it. Only what this process wrote is ever deleted: versions
    of other runs stay. A version's manifest goes last, so that a clean-up that stopped can be repeated.
    """
    numbers = versions(spark, location)
    readers = f"{location.rstrip('/')}/{READERS}"
    used = {int(_read_line(spark, f"{readers}/{name}")) for name in folder_names(spark, readers) if not name.endswith(".tmp")}
    outdated = [n for n in numbers[:-keep] if n not in used and f"{location.rstrip('/')}/{MANIFESTS}/{n}" in _WRITTEN]

    def folders(number: int) -> set[str]:
        return {f"{table_path(location, table)}/{name}" for table, names in _manifest(spark, location, number).items() for name in names}

    needed = set().union(*[folders(n) for n in numbers if n not in outdated])
    for number in outdated:
        for path in folders(number) - needed:
            if path in _WRITTEN or path.rsplit("/", 1)[0] in _WRITTEN:
                fs, hpath = _hadoop_fs(spark, path)
                fs.delete(hpath, True)
        fs, manifest = _hadoop_fs(spark, f"{location.rstrip('/')}/{MANIFESTS}/{number}")
        fs.delete(manifest, False)
    return outdated


def publish_table(df: DataFrame, location: str, table: str, snapshot: str | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table``, make it current and return its folder."""
    name = write_snapshot(df, location, table, snapshot)
    publish_snapshots(df.sparkSession, location, {table: name})
    return f"{table_path(location, table)}/{name}"


def read_table(spark: SparkSession, location: str, table: str | None = None,
               columns: list[str] | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None, version: int | None = None) -> DataFrame:
    """Read a warehouse table (all it holds, now or in an earlier ``version``) or any Spark source.

    With ``fmt="jdbc"`` (and ``options`` holding url, dbtable, ...) the same
    call reads a database table. ``columns`` prunes the read.
    """
    if fmt == "parquet" and table is not None:
        folders = current_folders(spark, location, table, version)
        if not folders:
            raise FileNotFoundError(f"table {table!r} is not published under {location}")
        df = spark.read.parquet(*[f"{table_path(location, table)}/{name}" for name in folders])
    else:
        reader = spark.read.format(fmt).options(**(options or {}))
        df = reader.load(location) if fmt != "jdbc" else reader.load()
    return df.select(*columns) if columns else df


def append_table(df: DataFrame, location: str, table: str, commit: str,
                 mapping: dict[str, str] | None = None) -> bool:
    """Append rows to a published table once for each ``commit``; whether this call did it.

    ``commit`` names what is appended, such as a delivery. A run that stopped before the
    rows were published can be repeated, and repeating one that had finished adds nothing.
    ``mapping`` selects and renames columns (source to target).
    """
    spark = df.sparkSession
    if commit in current_folders(spark, location, table):
        return False
    out = df.select(*[F.col(s).alias(t) for s, t in mapping.items()]) if mapping else df
    publish_snapshots(spark, location, {}, {table: write_snapshot(out, location, table, commit)})
    return True


#: The characters that windows-1252 has where ISO-8859-1 has control codes, and those codes.
_WINDOWS = {bytes([b]).decode("cp1252"): chr(b) for b in range(128, 160) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}
_WINDOWS_TEXT, _WINDOWS_CODES = "".join(_WINDOWS), "".join(_WINDOWS.values())
_REJECT_FORMAT = dict(sep=";", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def _recode(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == StringType() else f.name for f in df.schema])


def write_rejects(df: DataFrame, path: str, columns: list[str] | None = None, encoding: str = "UTF-8") -> int:
    """Overwrite a semicolon-separated, CRLF-terminated reject file with a header.

    Values are written as they are, surrounding white space included; a line feed inside one is
    written as CRLF, which Spark's CSV reader turns back. ``encoding`` may be ``windows-1252``,
    where each character that it lacks becomes a question mark; its bytes are written as
    ISO-8859-1, which Spark accepts without a setting. Returns the number of rows, counted on
    the way into the file, as a value may hold line breaks.
    """
    out = df.select(*columns) if columns else df
    if encoding == "windows-1252":
        lacks = f"[^\\x00-\\x7F\\xA0-\\xFF{_WINDOWS_TEXT}]"
        out = _recode(out, lambda c: F.translate(F.regexp_replace(c, lacks, "?"), _WINDOWS_TEXT, _WINDOWS_CODES))
        encoding = "ISO-8859-1"
    counted = Observation()
    (out.observe(counted, F.count("*").alias("n")).write.mode("overwrite")
     .options(**_REJECT_FORMAT, lineSep="\r\n", encoding=encoding, quoteAll=False).csv(path))
    return counted.get["n"]


def read_rejects(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """What a reject file holds; an empty field is null."""
    windows = encoding == "windows-1252"
    df = spark.read.schema(schema).options(**_REJECT_FORMAT, multiLine=True, emptyValue="",
                                           encoding="ISO-8859-1" if windows else encoding).csv(path)
    if windows:
        df = _recode(df, lambda c: F.translate(c, _WINDOWS_CODES, _WINDOWS_TEXT))
    return _recode(df, lambda c: F.when(c != "", c))


def create_warehouse(spark: SparkSession, location: str, schemas: dict[str, StructType]) -> list[str]:
    """Create every table with an empty snapshot unless it already has one.

    Returns the names of the tables created by this call.
    """
    existing = _newest_manifest(spark, location)[1]
    created = {table: write_snapshot(spark.createDataFrame([], schema), location, table, "empty")
               for table, schema in schemas.items() if table not in existing}
    if created:
        publish_snapshots(spark, location, created)
    return list(created)
