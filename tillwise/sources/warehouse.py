"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old data before the new data is committed. Instead, every
write goes to a new folder, and a numbered version file then lists the folders in the table::

    <root>/<table>/data/<unique name>/part-*.parquet
    <root>/<table>/versions/000000000007.json

A job that stops before writing the version file leaves the previous version intact. Published data
is never deleted, so concurrent readers are unaffected. Each table supports one writer at a time.
"""

import dataclasses
import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.concurrency import run_concurrently
from tillwise.session import apply_runtime_defaults
from tillwise.skew import aggregate_for_skew_join
from tillwise.sources import catalog
from tillwise.sources.files import Location, OwnFolder
from tillwise.sources.scratch import create_scratch_folder

# Upserts are merged on read until this many accumulate, then compacted into the base data.
MAX_PENDING_UPSERTS = 32
# Tiered compaction: this many appended folders are merged into one, then this many merged folders,
# and so on. Folder count and write amplification both grow logarithmically with the append count.
FOLDERS_PER_MERGE = 8


@dataclass(frozen=True)
class Snapshot:
    """A table version: base folders, plus upsert folders that replace earlier rows by ``key``.

    A streaming write also records its ``batch`` and the table version that the batch started from.
    """

    schema: dict
    folders: list[str]
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    batch: str | None = None
    version_before_batch: int = 0
    n_appends: int = 1


class Table:
    """A versioned table in a ``Warehouse``."""

    def __init__(self, root: Location, name: str, batch: str | None = None):
        self._root = root
        # Table names may come from file names, so escape them to prevent path traversal.
        self._location = root / quote(name, safe="").replace(".", "%2E")
        self._batch = batch
        self._unpublished: dict[str, OwnFolder] = {}

    def exists(self) -> bool:
        return self._version_file(1).exists()

    def version(self) -> int:
        """Return the latest version (0 if none), using exponential search instead of a listing."""

        def is_missing(version: int) -> bool:
            return not self._version_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._current())

    def read_before_batch(self, like: DataFrame) -> DataFrame:
        """Read the snapshot preceding the current batch.

        If there is none, return an empty DataFrame with the schema of ``like``.
        """
        snapshot = self._snapshot(self.version())
        if self._is_from_this_batch(snapshot):
            snapshot = self._snapshot(snapshot.version_before_batch)
        return self._rows(snapshot) if snapshot else like.limit(0)

    def stage(self, df: DataFrame) -> Snapshot:
        """Write ``df`` as a snapshot that is invisible to readers until passed to ``publish``."""
        folder = (self._location / "data").new_folder()
        try:
            df.write.parquet(folder.path, mode="append")
        except Exception:
            folder.remove()
            raise
        self._unpublished[folder.name] = folder
        return Snapshot(df.schema.jsonValue(), [folder.name])

    def discard(self, staged: Snapshot) -> None:
        """Delete the data of an unpublished snapshot staged by this instance."""
        for name in staged.folders:
            self._unpublished.pop(name).remove()

    def publish(self, snapshot: Snapshot) -> None:
        """Commit ``snapshot`` as the next version, replacing the table's contents."""
        content = json.dumps(dataclasses.asdict(snapshot))
        self._version_file(self.version() + 1).create_atomically(content)
        for name in snapshot.folders + snapshot.upserts:
            self._unpublished.pop(name, None)
        self._point_views()

    def expose(self, database: str, view: str) -> None:
        """Register a permanent view of the table that is refreshed after every write."""
        (self._location / "views" / quote(database, safe="")).write_text(view)
        self._point_views()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``."""
        self._write(df, lambda current, staged: staged)

    def append(self, df: DataFrame, cluster_by: str | None = None) -> None:
        """Append ``df`` to a table that is not maintained by upserts.

        Compacted folders are range-partitioned and sorted by ``cluster_by``, so data skipping
        stays effective for filters on that column.
        """

        def combine(current: Snapshot, staged: Snapshot) -> Snapshot:
            _check_same_columns(current, staged)
            folders = current.folders + staged.folders
            n_appends = current.n_appends + 1
            n_merge, quotient = 1, n_appends
            while quotient % FOLDERS_PER_MERGE == 0:
                n_merge = n_merge + FOLDERS_PER_MERGE - 1
                quotient = quotient // FOLDERS_PER_MERGE
            if n_merge > 1:
                merged_df = self._rows(Snapshot(current.schema, folders[-n_merge:]))
                if cluster_by:
                    merged_df = merged_df.sort(cluster_by)
                folders[-n_merge:] = self.stage(merged_df).folders
            return dataclasses.replace(current, folders=folders, n_appends=n_appends)

        self._write(df.sortWithinPartitions(cluster_by) if cluster_by else df, combine)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing all existing rows with the same non-null key.

        Only ``df`` is written, so the cost scales with the size of the change, not of the table.
        """

        def combine(current: Snapshot, staged: Snapshot) -> Snapshot:
            _check_same_columns(current, staged)
            upserts = current.upserts + staged.folders
            merged = dataclasses.replace(current, upserts=upserts, key=list(key))
            return (
                merged
                if len(upserts) < MAX_PENDING_UPSERTS
                else self.stage(self._rows(merged))
            )

        self._write(df, combine)

    def compact(self) -> str:
        """Compact the table into a single plain Parquet folder, if needed, and return its path."""
        current = self._current()
        if len(current.folders) > 1 or current.upserts:
            folders = self.stage(self._rows(current)).folders
            current = dataclasses.replace(
                current, folders=folders, upserts=[], n_appends=1
            )
            self.publish(current)
        return (self._location / "data" / current.folders[0]).qualified()

    def folders_in_use(self) -> set[str]:
        """Return the ``data`` folders that a cleanup must retain for readers and batch replay."""
        current = self._current()
        previous = (
            self._snapshot(current.version_before_batch) if current.batch else None
        )
        return {
            name for s in (current, previous) if s for name in s.folders + s.upserts
        }

    def _write(
        self, df: DataFrame, combine: Callable[[Snapshot, Snapshot], Snapshot]
    ) -> None:
        # Even a replayed batch must be fully computed so that the stream commits its state store.
        staged = self.stage(df)
        version = self.version()
        current = self._snapshot(version)
        if self._is_from_this_batch(current):
            self.discard(staged)
            return
        combined = combine(current, staged) if current else staged
        self.publish(
            dataclasses.replace(
                combined, batch=self._batch, version_before_batch=version
            )
        )

    def _point_views(self) -> None:
        views = self._location / "views"
        for database in views.matches("*"):
            data_folder = Location(self._root.spark, self.compact())
            catalog.create_parquet_view(
                unquote(database),
                (views / database).read_text(),
                data_folder,
                self._root,
            )

    def _current(self) -> Snapshot:
        snapshot = self._snapshot(self.version())
        if snapshot is None:
            raise FileNotFoundError(
                f"no table has been published at {self._location.path}"
            )
        return snapshot

    def _rows(self, snapshot: Snapshot) -> DataFrame:
        reader = self._location.spark.read.schema(StructType.fromJson(snapshot.schema))
        base = reader.parquet(*map(self._data_path, snapshot.folders))
        if not snapshot.upserts:
            return base
        changes = [
            reader.parquet(self._data_path(folder)) for folder in snapshot.upserts
        ]
        latest = _get_latest_by_key(changes, snapshot.key)
        unchanged = base.join(
            aggregate_for_skew_join(latest, snapshot.key), snapshot.key, "left_anti"
        )
        return unchanged.unionByName(latest).select(base.columns)

    def _is_from_this_batch(self, snapshot: Snapshot | None) -> bool:
        return bool(self._batch and snapshot and snapshot.batch == self._batch)

    def _snapshot(self, version: int) -> Snapshot | None:
        return (
            Snapshot(**json.loads(self._version_file(version).read_text()))
            if version
            else None
        )

    def _version_file(self, version: int) -> Location:
        return self._location / "versions" / f"{version:012d}.json"

    def _data_path(self, folder: str) -> str:
        return (self._location / "data" / folder).path


class Warehouse:
    """A collection of tables under ``root``, which defaults to a temporary scratch folder."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, batch: str | None = None
    ):
        self.spark = apply_runtime_defaults(spark)
        self.root = Location(spark, str(root or create_scratch_folder(spark)))
        self._batch = batch

    @classmethod
    def for_database(
        cls, spark: SparkSession, root: str | None, database: str | None
    ) -> "Warehouse":
        """Create a warehouse, requiring a ``root`` if it backs permanent views in ``database``."""
        if database and not root:
            raise ValueError(
                "a database needs a target, or its views would outlive their rows"
            )
        return cls(spark, root)

    def __getitem__(self, name: str) -> Table:
        return Table(self.root, name, self._batch)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self[name].replace(df)
        return self[name].read()

    def store_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables, staging all of them before publishing any."""
        tables = {name: self[name] for name in dfs}
        staged = run_concurrently(
            self.spark, dfs, lambda name: tables[name].stage(dfs[name])
        )
        for name, snapshot in staged.items():
            tables[name].publish(snapshot)
        return {name: table.read() for name, table in tables.items()}

    def expose(self, names: Collection[str], database: str) -> None:
        """Register the tables as views for any session sharing the catalog, e.g. a dashboard."""
        for name, view in catalog.encode_catalog_names(names).items():
            self[name].expose(database, view)

    def for_batch(self, batch: str) -> "Warehouse":
        """Return a warehouse over the same tables, each accepting one write for ``batch``.

        A micro-batch replayed after a restart discards the writes it already committed and
        completes the rest, which gives a stream exactly-once semantics across several tables.
        """
        return Warehouse(self.spark, self.root.path, batch)


def _check_same_columns(current: Snapshot, staged: Snapshot) -> None:
    expected, actual = (
        StructType.fromJson(s.schema).simpleString() for s in (current, staged)
    )
    if actual != expected:
        raise ValueError(f"cannot add rows of {actual} to a table of {expected}")


def _get_latest_by_key(changes: list[DataFrame], key: list[str]) -> DataFrame:
    """Return each key's rows from the last DataFrame in ``changes`` that contains that key."""
    if len(changes) == 1:
        return changes[0]
    indexed_dfs = [
        df.withColumn("_change", F.lit(index)) for index, df in enumerate(changes)
    ]
    history = reduce(DataFrame.unionByName, indexed_dfs)
    latest = aggregate_for_skew_join(history, key, F.max("_change").alias("_change"))
    return history.join(latest, [*key, "_change"], "left_semi").drop("_change")
