"""Layer folders that a rerun replaces atomically, without deleting anything.

A layer root holds one folder per written version and an append-only
commit log:

    <root>/v<time>-<id>/            tables of one run (the main table at the
                                    folder itself, others in subfolders)
    <root>/_commits/*.json          one record per finished run

A run writes its tables into a fresh version folder and, only after every
table's Spark job committed, appends one record listing them to
``_commits``. Readers resolve the latest committed version, so:

* a rerun replaces the visible layer whole, all its tables together;
* a run that stopped midway leaves the previous version visible, and its
  partial folder is never read;
* nothing is deleted: old versions stay until an operator's retention
  policy removes them.

Rows can also be added to a layer: the new version then lists the parts
written earlier beside its own, and nothing is copied. A derived layer keeps
the names of the parts it was built from, which tells what has changed since.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN = ""  # name of the table stored at the version folder itself

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField(
            "tables",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("version", T.StringType()),
                        T.StructField("format", T.StringType()),
                        T.StructField("rows", T.LongType()),
                        T.StructField("partition_by", T.ArrayType(T.StringType())),
                        T.StructField("earlier", T.ArrayType(T.StringType())),
                    ]
                )
            ),
        ),
        T.StructField("sources", T.ArrayType(T.StringType())),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """One table of a version: its rows, format and partition keys.

    ``cluster_partitions`` shuffles rows by the partition keys first, so each
    key value is written by one task as one file; that suits small tables
    (marts) and is off by default, since for large tables it would put a
    whole hot key in one task.
    """

    df: DataFrame
    fmt: str = "parquet"
    partition_by: tuple[str, ...] = ()
    cluster_partitions: bool = False
    compression: str | None = "snappy"


@dataclass(frozen=True)
class Written:
    """A table written within a version folder, and the parts of earlier versions that belong to it."""

    path: str
    format: str
    rows: int
    partition_by: tuple[str, ...] = ()
    earlier: tuple[str, ...] = ()

    @property
    def parts(self) -> tuple[str, ...]:
        """All folders with rows of the table, newest first."""
        return (self.path, *self.earlier)


@dataclass(frozen=True)
class Version:
    """A committed run: its folder, its tables, and the parts of another layer that they were built from."""

    root: str
    name: str
    tables: Mapping[str, Written]
    sources: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"


def new_version(root: str) -> str:
    """A fresh, time-ordered version folder name under ``root``."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, version: str, name: str = MAIN) -> str:
    return f"{root}/{version}" + (f"/{name}" if name else "")


def write_table(spec: TableSpec, path: str) -> Written:
    """Write one table to a new folder; the row count is observed during the write."""
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    data = spec.df
    if spec.partition_by and spec.cluster_partitions:
        # With a number given, Spark doesn't merge small partitions: one task would write all folders one by one.
        data = data.repartition(data.sparkSession.sparkContext.defaultParallelism, *spec.partition_by)
    data = data.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = data.write.mode("errorifexists")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    if spec.compression is not None and spec.fmt == "parquet":
        writer = writer.option("compression", spec.compression)
    if spec.fmt == "csv":
        writer = writer.option("header", True)
    writer.format(spec.fmt).save(path)
    return Written(path, spec.fmt, int(observation.get["rows"]), tuple(spec.partition_by))


def write_tables(
    root: str, version: str, tables: Mapping[str, TableSpec], parallelism: int = 4
) -> dict[str, Written]:
    """Write tables into a version folder without committing it.

    Independent tables are written as concurrent Spark jobs (small outputs
    need few tasks each, so running them side by side keeps executors
    busy). A table named :data:`MAIN` is written first, at the folder itself.
    """
    written: dict[str, Written] = {}
    if MAIN in tables:
        written[MAIN] = write_table(tables[MAIN], table_path(root, version))
    others = [(n, s) for n, s in tables.items() if n != MAIN]

    def one(item):
        name, spec = item
        return name, write_table(spec, table_path(root, version, name))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written.update(pool.map(one, others))
    return written


def _latest_commit(spark: SparkSession, root: str) -> Row | None:
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.col("number").desc_nulls_last(), F.col("version").desc()).first()


def commit(
    spark: SparkSession,
    root: str,
    version: str,
    written: Mapping[str, Written],
    keep_others: bool = False,
    sources: Sequence[str] = (),
) -> Version:
    """Make a fully written version the current one.

    Versions are numbered from the commit log, so a run is current after its
    commit whatever its machine's clock says. With ``keep_others`` tables that
    this run didn't write stay as the previous version has them, and so does
    what it was built from.
    """
    previous = _latest_commit(spark, root)
    tables = {
        name: (name, version, w.format, w.rows, list(w.partition_by), [p.removeprefix(f"{root}/") for p in w.earlier])
        for name, w in written.items()
    }
    if previous and keep_others:
        written = {**_tables_of(root, previous), **written}
        tables = {t["name"]: (t["name"], t["version"] or previous["version"], *t[2:]) for t in previous["tables"]} | tables
        sources = previous["sources"] or ()
    record = [((previous["number"] or 0) + 1 if previous else 1, version, list(tables.values()), list(sources))]
    spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
        f"{root}/_commits"
    )
    return Version(root, version, dict(written), tuple(sources))


def write_layer(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    compression: str | None = "snappy",
    cluster_partitions: bool = False,
    sources: Sequence[str] = (),
) -> Written:
    """Write ``df`` as the main table of a new version of ``root`` and commit it."""
    version = new_version(root)
    spec = TableSpec(df, fmt, tuple(partition_by), cluster_partitions, compression)
    written = write_tables(root, version, {MAIN: spec})
    commit(df.sparkSession, root, version, written, sources=sources)
    return written[MAIN]


def write_part(df: DataFrame, root: str, earlier: Sequence[str]) -> Written:
    """Write ``df`` as a new Parquet part of a layer beside the ``earlier`` parts that stay.

    Without rows nothing is committed and the layer stays as it is, unless
    other parts than before are to stay.
    """
    old = current_version(df.sparkSession, root).tables[MAIN]
    version = new_version(root)
    new = write_table(TableSpec(df), table_path(root, version))
    if not new.rows and tuple(earlier) == old.parts:
        return old
    rows = new.rows + (old.rows if tuple(earlier) == old.parts else df.sparkSession.read.parquet(*earlier).count() if earlier else 0)
    whole = replace(new, rows=rows, earlier=tuple(earlier))
    commit(df.sparkSession, root, version, {MAIN: whole})
    return whole


def current_version(spark: SparkSession, root: str) -> Version:
    """The latest committed version of the layer at ``root``."""
    latest = _latest_commit(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no committed layer under {root}")
    return Version(root, latest["version"], _tables_of(root, latest), tuple(latest["sources"] or ()))


def _tables_of(root: str, record: Row) -> dict[str, Written]:
    return {
        t["name"]: Written(
            table_path(root, t["version"] or record["version"], t["name"]),
            t["format"],
            t["rows"],
            tuple(t["partition_by"] or ()),
            tuple(f"{root}/{part}" for part in t["earlier"] or ()),
        )
        for t in record["tables"]
    }


def read_table(spark: SparkSession, written: Written, schema: T.StructType | None = None) -> DataFrame:
    """Rows of one written table.

    Partition columns are recovered from folder names and come last. A
    ``schema`` (required for CSV) lists the file columns, then the partition
    columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if written.format == "csv":
        if schema is None:
            raise ValueError("reading a CSV table needs its schema")
        return reader.option("header", True).csv(written.path)
    return reader.parquet(*written.parts)


def read_layer(
    spark: SparkSession, root: str, schema: T.StructType | None = None, table: str = MAIN
) -> DataFrame:
    """Rows of a table of the latest committed version of a layer."""
    return read_table(spark, current_version(spark, root).tables[table], schema)
