"""Streaming sources for input tables, including tables with deletes.

A file stream can only watch an append-only folder. Any other table is mirrored into such a folder as a change data
feed, in which ``_copies`` is the number of times a row was inserted or, if negative, deleted.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.groups import union_by_name
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import INPUT_SCHEMAS
from rollcall.storage.columns import to_ddl
from rollcall.storage.files import Folder, file_count
from rollcall.storage.warehouse import Warehouse
from rollcall.streaming.runner import get_files_per_batch

_SOURCE_STATE = "_source.json"


class Inbox:
    """An append-only folder of Parquet files that serves as the streaming source for one input table."""

    def __init__(self, spark: SparkSession, path: str, table: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._table = table
        self._schema = INPUT_SCHEMAS[table] | {"_copies": "bigint"}

    def take_in(self, landing: Landing) -> None:
        """Sync changes from the landing table. This is a no-op for an externally populated folder."""

    def backlog(self) -> DataFrame:
        """Return all rows received so far as a static DataFrame."""
        df = self._spark.read.schema(to_ddl(self._schema)).parquet(
            self._folder.path, recursiveFileLookup=True
        )
        return df.fillna({"_copies": 1})

    def stream(self, every: str | None) -> DataFrame:
        """Return a streaming DataFrame with micro-batches sized for ``run_stream`` with the same ``every``."""
        batch_size = get_files_per_batch(file_count(self.backlog()), every)
        reader = self._spark.readStream.schema(to_ddl(self._schema)).option(
            "maxFilesPerTrigger", batch_size
        )
        return reader.parquet(self._folder.path, recursiveFileLookup=True).fillna(
            {"_copies": 1}
        )


class Mirror(Inbox):
    """An inbox populated with the change data feed of a landing table.

    Each change set is published atomically with the source state that it reflects, so an interruption at any
    point neither loses nor duplicates a change.
    """

    def take_in(self, landing: Landing) -> None:
        change_sets = self._folder.names("delivery-*")
        state = landing.state(self._table)
        last_state = (
            json.loads(self._folder.read_text(f"{change_sets[-1]}/{_SOURCE_STATE}"))
            if change_sets
            else None
        )
        if change_sets and last_state == state:
            return
        if change_sets:
            changes = self._changes(landing, last_state, state)
        else:
            changes = landing.table(self._table).selectExpr("*", "1L AS _copies")
        timestamp_col = next(
            name for name, data_type in changes.dtypes if data_type == "timestamp_ntz"
        )
        by_quarter = changes.selectExpr(
            "*", f"year({timestamp_col}) * 10 + quarter({timestamp_col}) AS quarter"
        )
        with self._folder.draft_of(f"delivery-{len(change_sets):08d}") as temp_dir:
            by_quarter.write.partitionBy("quarter").parquet(temp_dir)
            Folder(self._spark, temp_dir).create_text(_SOURCE_STATE, json.dumps(state))

    def _changes(
        self, landing: Landing, last_state: list[str] | str, state: list[str] | str
    ) -> DataFrame:
        """Return net row changes: from added and removed folders for a versioned table, otherwise by a full diff."""
        if isinstance(last_state, list) and isinstance(state, list):
            new = landing.rows_in(self._table, set(state) - set(last_state)).selectExpr(
                "*", "1L AS _copies"
            )
            if set(last_state) <= set(state):
                return new
            old = landing.rows_in(self._table, set(last_state) - set(state)).selectExpr(
                "*", "-1L AS _copies"
            )
        else:
            new = landing.table(self._table).selectExpr("*", "1L AS _copies")
            old = self.backlog().withColumn("_copies", -F.col("_copies"))
        diff = (
            union_by_name([new, old])
            .groupBy(*INPUT_SCHEMAS[self._table])
            .agg(F.sum("_copies").alias("_copies"))
        )
        return diff.filter("_copies <> 0")


def open_inbox(
    landing: Landing, table: str, warehouse: Warehouse, inbox_dir: str | None
) -> Inbox:
    """Open ``inbox_dir`` if given, else the landing table: directly if it is a plain folder, otherwise via a mirror."""
    if inbox_dir := inbox_dir or landing.growing_folder(table):
        return Inbox(landing.spark, inbox_dir, table)
    mirror = Mirror(landing.spark, warehouse.folder / f"inbox/{table}", table)
    mirror.take_in(landing)
    return mirror
