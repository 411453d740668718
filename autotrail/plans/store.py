"""Tables that a load changes together, as Spark tables partitioned by version.

Each table is one Parquet folder with a partition per write (``version``). The
state of the listings has a second partition column, ``part``, a hash of the
listing id: a load rewrites only the parts whose listings it touches. The table
``commits`` says which partitions count, and readers filter on them. Appending
to it switches the readers of all tables in one step; what a failed load wrote
is named by no commit and so never read. A store takes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autotrail.schema import (
    BATCH_RECORDS,
    HISTORY,
    INBOX_FILES,
    KEY,
    LEDGER,
    LISTINGS,
    LOAD_SUMMARY,
)

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "listing_history": HISTORY,
    "load_ledger": LEDGER,
    "load_summary": LOAD_SUMMARY,
    "inbox_files": INBOX_FILES,
    "inbox_records": BATCH_RECORDS,
}
BY_LISTING = {"listings"}

_COMMITS = "number long, table_name string, parts array<struct<part:int,version:string,folder:string>>, columns string, last_id long"


@dataclass(frozen=True)
class Part:
    """A partition that counts: of the store's own table, or of one in ``folder`` that it was created from."""

    part: int
    version: str | None = None
    folder: str | None = None


@dataclass(frozen=True)
class Table:
    """``columns`` is the schema as JSON; ``last_id`` the largest history id, where known."""

    parts: tuple[Part, ...]
    columns: str
    last_id: int | None = None

    def with_rows_of(self, added: Table) -> Table:
        return replace(added, parts=self.parts + added.parts)

    def with_parts_of(self, new: Table) -> Table:
        """Its parts take the place of those with the same numbers."""
        numbers = {p.part for p in new.parts}
        return replace(new, parts=tuple(p for p in self.parts if p.part not in numbers) + new.parts)


@dataclass(frozen=True)
class Version:
    number: int
    tables: dict[str, Table]


class TableStore:
    """The tables below ``root``, a folder that all executors reach.

    ``parts`` is how many parts the listings are dealt over. It is fixed when the
    store is created; choose it so that a part is some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts
        self._made: list[str] = []

    def current(self) -> Version:
        """The newest committed version. One row per table comes to the driver."""
        commits = self.spark.read.schema(_COMMITS).parquet(f"{self.root}/commits")
        newest = commits.groupBy("table_name").agg(F.max("number").alias("number"), F.max_by(
            F.struct("parts", "columns", "last_id"), "number").alias("t")).collect()
        tables = {r.table_name: Table(tuple(Part(**p.asDict()) for p in r.t.parts), r.t.columns, r.t.last_id) for r in newest}
        return Version(max(r.number for r in newest), tables)

    def commit(self, base: Version, changed: dict[str, Table]) -> Version:
        """Publish ``changed`` on top of ``base``; its other tables stay as they are."""
        version = Version(base.number + 1, base.tables | changed)
        rows = [(version.number, name, [(p.part, p.version, p.folder) for p in t.parts], t.columns, t.last_id)
                for name, t in changed.items()]
        # One file, so that a commit is there as a whole or not at all.
        self.spark.createDataFrame(rows, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return version

    def create(self, sources: dict[str, str]) -> Version:
        """Start with existing tables, given by their folders; nothing is copied."""
        tables = {}
        for name, schema in SCHEMAS.items():
            parts = range(self.parts if name in BY_LISTING else 1)
            tables[name] = Table(tuple(Part(i, folder=sources[name]) for i in parts) if name in sources else
                                 tuple(Part(i) for i in parts if name in BY_LISTING), schema.json())
        return self.commit(Version(-1, {}), tables)

    def part_of(self, version: Version) -> Column:
        """The part of the state that holds a row's listing."""
        return F.pmod(F.xxhash64(KEY), F.lit(len(version.tables["listings"].parts))).cast("int")

    def read(self, name: str, version: Version | None = None, parts: Collection[int] | None = None) -> DataFrame:
        """A table as of ``version`` (by default the current one), whole or only some of its parts."""
        version = version or self.current()
        return self.rows(name, version.tables[name], version, parts)

    def rows(self, name: str, table: Table, version: Version, parts: Collection[int] | None = None) -> DataFrame:
        """The rows of a table that may not be committed yet."""
        schema = T.StructType.fromJson(json.loads(table.columns))
        wanted = [p for p in table.parts if parts is None or p.part in parts]
        frames = []
        own = [p for p in wanted if p.version]
        if own:
            by_listing = name in BY_LISTING
            columns = T.StructType([*schema.fields, T.StructField("version", T.StringType())]
                                   + [T.StructField("part", T.IntegerType())] * by_listing)
            stored = self.spark.read.schema(columns).parquet(f"{self.root}/{name}")
            # Over partition columns only, so that Spark lists but never opens other versions.
            place = F.concat_ws("/", "version", "part") if by_listing else F.col("version")
            frames.append(stored.where(place.isin([f"{p.version}/{p.part}" if by_listing else p.version for p in own]))
                          .select(*schema.fieldNames()))
        for folder in sorted({p.folder for p in wanted if p.folder}):
            given = self.spark.read.schema(schema).parquet(folder)
            held = [p.part for p in wanted if p.folder == folder]
            frames.append(given if len(held) == len(table.parts) or name not in BY_LISTING
                          else given.where(self.part_of(version).isin(held)))
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, name: str, parts: Collection[int] | None = None, base: Version | None = None,
              cluster_by: Collection[str] = ()) -> Table:
        """Write ``df`` as a new version of table ``name``, which no reader sees before it is committed.

        For the listings, ``parts`` names the parts that ``df`` holds in full (by
        default all). With ``cluster_by`` each part is sorted by these columns.
        """
        version = uuid.uuid4().hex
        folder = f"{self.root}/{name}/version={version}"
        self._made.append(folder)
        if name not in BY_LISTING:
            df.write.mode("errorifexists").parquet(folder)
            return Table((Part(0, version),), df.schema.json())
        base = base or self.current()
        placed = df.withColumn("part", self.part_of(base)).hint("rebalance", "part")
        if cluster_by:
            placed = placed.sortWithinPartitions("part", *cluster_by)
        placed.write.mode("errorifexists").partitionBy("part").parquet(folder)
        held = range(len(base.tables[name].parts)) if parts is None else parts
        return Table(tuple(Part(i, version) for i in held), df.schema.json())

    def publish(self, name: str, df: DataFrame, cluster_by: Collection[str] = ()) -> DataFrame:
        """Replace table ``name`` by ``df`` in one step, and read it back. Its columns may change."""
        base = self.current()
        new = self.write(df, name, base=base, cluster_by=cluster_by)
        old = base.tables.get(name)
        return self.read(name, self.commit(base, {name: replace(new, last_id=old.last_id if old else None)}))

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result once and read it back, so that later jobs don't compute it again."""
        folder = f"{self.root}/staged/{label}-{uuid.uuid4().hex}"
        self._made.append(folder)
        df.write.mode("errorifexists").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def unused_files(self) -> DataFrame:
        """``(table_name, length)`` of every stored data file that the current version doesn't use."""
        used = [f"{name}/{p.version}/{p.part if name in BY_LISTING else ''}"
                for name, t in self.current().tables.items() for p in t.parts if p.version]
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(self.root).select("path", "length"))
        place = r"/([^/]+)/version=([^/]+)/(?:part=(\d+)/)?[^/]+$"
        table, version, part = (F.regexp_extract("path", place, i) for i in (1, 2, 3))
        # Staged tables are steps on the way to the next state of the listings.
        name = F.when(F.col("path").contains("/staged/"), "listings").otherwise(table)
        return files.where((name != "") & ~F.concat_ws("/", table, version, part).isin(used)).select(name.alias("table_name"), "length")

    def reclaim(self) -> None:
        """Delete the partitions and staged tables that this object wrote and the current version doesn't use.

        No reader may still be following an older version.
        """
        used: dict[str, set[int]] = {}
        for name, table in self.current().tables.items():
            for p in table.parts:
                used.setdefault(f"{self.root}/{name}/version={p.version}", set()).add(p.part)
        for folder in self._made:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            if folder not in used:
                files.delete(path, True)
                continue
            for inner in files.listStatus(path):
                name = inner.getPath().getName()
                if name.startswith("part=") and int(name.removeprefix("part=")) not in used[folder]:
                    files.delete(inner.getPath(), True)
        self._made = [folder for folder in self._made if folder in used]
