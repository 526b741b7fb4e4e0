"""Versioned Parquet tables with atomic commits and time travel.

Spark writes each batch to its own folder, and nothing is overwritten or deleted. A numbered JSON
commit file then lists the folders that make up each table::

    _commits/00000003.json
    fact_subsidy_claims/_batch=v3-5f0c1e7a9b2d/date_key=202507/part-....parquet

Readers only see committed folders, so a job that fails midway leaves the previous version current,
and restores and clones copy no data. A warehouse supports only one writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import partial, reduce
from itertools import takewhile
from operator import eq
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from rollcall.functions.dates import utc_now
from rollcall.parallel import run_concurrently
from rollcall.storage.columns import Schema, to_ddl, create_empty_df, empty_query_sql
from rollcall.storage.files import Folder
from rollcall.storage.scratch import new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VIEWS = "views"


class NotStoredError(LookupError):
    """Raised when the requested table or version does not exist in the warehouse."""


@dataclass(frozen=True)
class Table:
    """A table's schema, layout and data folders.

    ``partition_by`` names an integer column, such as a month key. An unpartitioned table may set ``bucket_by`` to a
    SQL expression that splits each batch into bucket folders, so updating a few keys rewrites only their buckets.
    """

    schema: Schema
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    bucket_by: str | None = None

    def with_folders(self, folders: Iterable[str]) -> "Table":
        return replace(self, folders=list(folders))

    def partition_of(self, folder: str) -> int | None:
        value = folder.rpartition("=")[2]
        return None if value == _NULL_PARTITION else int(value)

    @property
    def partitions(self) -> set[int | None]:
        return {self.partition_of(folder) for folder in self.folders}

    def scan(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        schema = self.schema | {"_batch": "string"}
        # Group by base path, since a clone also references folders in its source warehouse.
        by_base = defaultdict(list)
        for folder in self.folders:
            by_base[folder.rpartition("/_batch=")[0]].append(folder)
        scans = [
            spark.read.schema(to_ddl(schema))
            .option("basePath", base)
            .parquet(*by_base[base])
            for base in by_base
        ]
        df = (
            reduce(DataFrame.unionByName, scans)
            if scans
            else create_empty_df(spark, schema)
        )
        return df.select(*(schema if with_batch else self.schema))

    def scan_sql(self) -> str:
        """Return SQL that reads the table, for catalog views. Uses one scan per partition, not one per batch."""
        selects = [empty_query_sql(self.schema)]
        batches = defaultdict(list)
        for folder in self.folders:
            base, _, suffix = folder.rpartition("/_batch=")
            batch, _, partition = suffix.partition("/")
            batches[base, partition].append(batch)
        for (base, partition), batch_names in batches.items():
            columns = dict(zip(self.schema, self.schema, strict=True))
            if self.partition_by:
                value = self.partition_of(partition)
                columns[self.partition_by] = "NULL" if value is None else str(value)
            path_glob = f"{base}/_batch={{{','.join(batch_names)}}}/{partition}"
            selects.append(
                f"SELECT {', '.join(columns.values())} FROM parquet.`{path_glob}`"
            )
        return " UNION ALL ".join(f"({select})" for select in selects)


class Tables(dict[str, Table]):
    """Tables by name."""

    def __missing__(self, name: str) -> Table:
        raise NotStoredError(
            f"there is no table {name}; the tables are: {', '.join(sorted(self)) or 'none'}"
        )


@dataclass
class Snapshot:
    """All tables of a warehouse at one version. Version 0 is the empty warehouse.

    ``marks`` holds small metadata values, such as stream progress. Jobs commit them atomically with
    their data, so the two are always consistent.
    """

    spark: SparkSession
    version: int = 0
    committed_at: datetime | None = None
    statement: str | None = None
    tables: Tables = field(default_factory=Tables)
    marks: dict[str, Any] = field(default_factory=dict)

    def frozen(self) -> "Snapshot":
        """Return a copy of the current table metadata, for comparison after a transaction changes it."""
        return Snapshot(self.spark, tables=Tables(self.tables))

    def read(
        self, name: str, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        table = self.tables[name]
        if partitions is not None:
            table = table.with_folders(
                f for f in table.folders if table.partition_of(f) in partitions
            )
        return table.scan(self.spark)


@dataclass(kw_only=True)
class Transaction(Snapshot):
    """The uncommitted next version. It reads its own writes, so they can be validated before the commit."""

    folder: Folder
    started_at: datetime

    def create(
        self, name: str, schema: Schema, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, Table(schema, partition_by))

    def bucket(self, name: str, column: str, num_buckets: int) -> None:
        """Bucket future writes to the table into ``num_buckets`` folders by a hash of ``column``."""
        self.tables[name] = replace(
            self.tables[name], bucket_by=f"pmod(xxhash64({column}), {num_buckets:d})"
        )

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Table:
        """Append rows to a table, creating it if needed. Returns a ``Table`` of only the appended rows."""
        schema = dict(df.dtypes)
        self.create(name, schema, partition_by)
        table = self.tables[name]
        if schema != table.schema:
            raise ValueError(
                f"{name} has the columns {to_ddl(table.schema)}, not {to_ddl(schema)}"
            )
        new_folders = self._write(name, df, table.partition_by, table.bucket_by)
        self.tables[name] = table.with_folders(table.folders + new_folders)
        return table.with_folders(new_folders)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self.drop(name)
        self.append(name, df, partition_by)

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Collection[int | None]
    ) -> None:
        """Overwrite the given partitions with ``df``. Any of them with no rows in ``df`` ends up empty."""
        table = self.tables[name]
        self.tables[name] = table.with_folders(
            f for f in table.folders if table.partition_of(f) not in partitions
        )
        self.append(name, df)

    def replace_split(
        self, df: DataFrame, destination: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite tables in one pass: ``destination`` names each row's table, ``columns`` each table's columns."""
        batch = f"split/{self._batch_name()}"
        dtypes = dict(df.dtypes)
        df.withColumn("_batch", destination).write.partitionBy("_batch").parquet(
            self.folder / batch
        )
        for name, table_columns in columns.items():
            folders = [
                self.folder / f"{batch}/{part}"
                for part in self.folder.names(f"{batch}/_batch={name}")
            ]
            self.tables[name] = Table(
                {column: dtypes[column] for column in table_columns}, folders=folders
            )

    def take_out(self, name: str, row_filter: Transform) -> DataFrame | None:
        """Detach the folders that contain a row matching ``row_filter`` and return all their rows.

        This is copy-on-write: the caller appends the rows to retain, and other folders are not rewritten.
        Returns None if nothing matches.
        """
        table = self.tables[name]
        if not table.folders:
            return None
        suffix = "'/_batch=' || _batch"
        if table.partition_by:
            suffix += f" || '/{table.partition_by}=' || coalesce(string({table.partition_by}), '{_NULL_PARTITION}')"
        matched_df = (
            row_filter(table.scan(self.spark, with_batch=True))
            .selectExpr(suffix)
            .distinct()
        )
        matched_suffixes = tuple(row[0] for row in matched_df.collect())
        if not matched_suffixes:
            return None
        self.tables[name] = table.with_folders(
            f for f in table.folders if not f.endswith(matched_suffixes)
        )
        return table.with_folders(
            f for f in table.folders if f.endswith(matched_suffixes)
        ).scan(self.spark)

    def truncate(self, name: str) -> None:
        """Empty the table and keep its schema."""
        self.tables[name] = self.tables[name].with_folders([])

    def drop(self, name: str) -> None:
        """Drop the table from this version if it exists. Earlier versions keep it."""
        self.tables.pop(name, None)

    def _batch_name(self) -> str:
        return f"v{self.version}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, bucket_by: str | None
    ) -> list[str]:
        batch_name = self._batch_name()
        batch_dir = f"{name}/_batch={batch_name}"
        if bucket_by:
            bucketed_df = df.selectExpr(
                "*", f"'{batch_name}-' || string({bucket_by}) AS _batch"
            )
            bucketed_df.write.mode("append").partitionBy("_batch").parquet(
                self.folder / name
            )
            return [
                self.folder / f"{name}/{part}"
                for part in self.folder.names(f"{batch_dir}-*")
            ]
        if partition_by is None:
            df.write.parquet(self.folder / batch_dir)
            return [self.folder / batch_dir]
        # Write without repartitioning to avoid a shuffle and keep skewed partitions spread across tasks.
        df.write.partitionBy(partition_by).parquet(self.folder / batch_dir)
        return [
            self.folder / f"{batch_dir}/{part}"
            for part in self.folder.names(f"{batch_dir}/{partition_by}=*")
        ]


def _get_base_version(version: int) -> int:
    """Return the version from which a commit inherits each table's leading folders instead of listing them again.

    The base is the version number with its lowest set bit cleared. After n appends, reading a version therefore
    takes at most log n commit files, and no folder is listed in more than log n of them.
    """
    return version & (version - 1)


class Warehouse:
    """A folder of versioned tables. Defaults to a new scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "warehouse"))
        self._commits = Folder(spark, self.folder / "_commits")

    @property
    def version(self) -> int:
        """The latest version. Commit numbers have no gaps, so an exponential search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(f"{version:08d}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, which defaults to the current version."""
        current = self.version
        version = current if version is None else version
        if not 0 <= version <= current:
            raise NotStoredError(
                f"there is no version {version}; {self.folder.path} is at version {current}"
            )
        return self._read_commit(version)

    def _read_commit(self, version: int) -> Snapshot:
        if not version:
            return Snapshot(self.spark)
        commit = json.loads(self._commits.read_text(f"{version:08d}.json"))
        tables = Tables()
        inherited = commit.get("inherited", {})
        base = self._read_commit(_get_base_version(version) if inherited else 0)
        for name, table in commit["tables"].items():
            folders = (
                base.tables[name].folders[: inherited[name]]
                if name in inherited
                else []
            )
            folders += (
                path if ":/" in path else self.folder / path
                for path in table["folders"]
            )
            tables[name] = Table(**table).with_folders(folders)
        committed_at = datetime.fromisoformat(commit["committed_at"])
        return Snapshot(
            self.spark,
            version,
            committed_at,
            commit["statement"],
            tables,
            commit["marks"],
        )

    def history(self) -> Iterator[Snapshot]:
        """Iterate over all committed snapshots, newest first."""
        return map(self._read_commit, range(self.version, 0, -1))

    def as_of(self, timestamp: datetime) -> Snapshot:
        """Return the latest snapshot committed at or before ``timestamp``."""
        return next(
            (commit for commit in self.history() if commit.committed_at <= timestamp),
            Snapshot(self.spark),
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the current version."""
        return name in self.snapshot().tables

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(
        self, statement: str, at: datetime | None = None, only_if_changed: bool = False
    ) -> Iterator[Transaction]:
        """Commit all changes in the block atomically as one version, or nothing if it raises.

        ``at`` overrides the commit timestamp for backfills; it defaults to the UTC time at which the block exits.
        Intermediate results materialized in the block are deleted on exit. Raises ``FileExistsError`` if another
        version was committed concurrently.
        """
        base = self.snapshot()
        tx = Transaction(
            self.spark,
            base.version + 1,
            statement=statement,
            folder=self.folder,
            started_at=utc_now(),
        )
        tx.tables.update(base.tables)
        tx.marks.update(base.marks)
        with scratch_scope(self.spark):
            yield tx
        if not only_if_changed or (tx.tables, tx.marks) != (base.tables, base.marks):
            tx.committed_at = at or utc_now()
            self._commit(tx)

    def _commit(self, tx: Transaction) -> None:
        tables = {}
        inherited = {}
        base = self._read_commit(_get_base_version(tx.version))
        for name, table in tx.tables.items():
            base_folders = base.tables[name].folders if name in base.tables else []
            if prefix_length := sum(
                takewhile(bool, map(eq, base_folders, table.folders))
            ):
                inherited[name] = prefix_length
            # Store the warehouse's own folders as relative paths, so that it can be moved or copied as a whole.
            paths = (
                path.removeprefix(self.folder / "")
                for path in table.folders[prefix_length:]
            )
            tables[name] = asdict(table.with_folders(paths))
        commit = {
            "committed_at": tx.committed_at.isoformat(),
            "statement": tx.statement,
            "tables": tables,
            "inherited": inherited,
            "marks": tx.marks,
        }
        self._commits.create_text(
            f"{tx.version:08d}.json", json.dumps(commit, indent=1)
        )
        log.info("%s is at version %d: %s", self.folder.path, tx.version, tx.statement)
        _refresh_views(tx)

    def publish(self, **tables: DataFrame) -> DataFrame:
        """Overwrite a report and its related tables in one commit. Returns the first table as stored."""
        with self.transaction(f"PUBLISH {', '.join(tables)}") as tx:
            run_concurrently(
                self.spark,
                *(partial(tx.replace, name, df) for name, df in tables.items()),
            )
        return tx.read(next(iter(tables)))

    def restore(self, name: str, version: int) -> Snapshot:
        """Restore a table to its state at ``version`` in a new commit."""
        with self.transaction(f"RESTORE {name} TO VERSION {version}") as tx:
            tx.tables[name] = self.snapshot(version).tables[name]
        return tx

    def rewind(self, version: int) -> Snapshot:
        """Restore all tables and ``marks`` to their state at ``version`` in a new commit."""
        target = self.snapshot(version)
        with self.transaction(f"RESTORE ALL TO VERSION {version}") as tx:
            tx.tables, tx.marks = target.tables, target.marks | {
                _VIEWS: tx.marks.get(_VIEWS, {})
            }
        return tx

    def clone(self, path: str | None = None) -> "Warehouse":
        """Create a shallow clone that shares the existing data files and is versioned independently."""
        source = self.snapshot()
        target = Warehouse(self.spark, path)
        with target.transaction(
            f"CLONE {self.folder.path} AT VERSION {source.version}"
        ) as tx:
            tx.tables = source.tables
            tx.marks = {
                key: value for key, value in source.marks.items() if key != _VIEWS
            }
        return target

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends into one batch of full-sized files."""
        with self.transaction(f"COMPACT {name}") as tx:
            df = tx.read(name)
            partition_by = tx.tables[name].partition_by
            rebalanced_df = (
                df.hint("rebalance", partition_by)
                if partition_by
                else df.hint("rebalance")
            )
            tx.truncate(name)
            tx.append(name, rebalanced_df)

    def expose(self, views: Mapping[str, str]) -> None:
        """Register tables as SQL views, given as {view: table}. The views are refreshed on every commit.

        A database-qualified name, like ``audit.dim_date``, creates a persistent view for all sessions that
        share the catalog. An unqualified name creates a temporary view in this session.
        """
        current = self.snapshot()
        registered_views = current.marks.get(_VIEWS, {})
        if views.items() <= registered_views.items():
            _refresh_views(current)
            return
        with self.transaction(f"EXPOSE {', '.join(views)}") as tx:
            tx.marks[_VIEWS] = {**registered_views, **views}


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view: persistent if the name is database-qualified, otherwise temporary."""
    spark.sql(
        f"CREATE OR REPLACE {'' if '.' in name else 'TEMPORARY'} VIEW {name} AS {query}"
    )


def _refresh_views(snapshot: Snapshot) -> None:
    for view, table in snapshot.marks.get(_VIEWS, {}).items():
        database = view.rpartition(".")[0]
        if database and not snapshot.spark.catalog.databaseExists(database):
            log.warning(
                "the view %s is not updated, because this session's catalog lacks its database",
                view,
            )
        elif table not in snapshot.tables:
            snapshot.spark.sql(f"DROP VIEW IF EXISTS {view}")
        elif database:
            create_view(snapshot.spark, view, snapshot.tables[table].scan_sql())
        else:
            snapshot.read(table).createOrReplaceTempView(view)
