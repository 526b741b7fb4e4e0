"""Access to the input tables that jobs read."""

import copy
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.groups import fingerprint
from rollcall.sources.registers import get_latest_records
from rollcall.sources.schemas import (
    CLAIMS,
    ENROLLMENT,
    FACILITIES,
    FEEDS,
    INPUT_SCHEMAS,
    INSPECTIONS,
    OPERATORS,
)
from rollcall.storage.columns import to_ddl, create_empty_df
from rollcall.storage.files import list_files
from rollcall.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# These tables may be missing in a deployment that has no change records or region misspellings yet.
_OPTIONAL = ("license_changes", "facility_changes", "region_aliases")
_REGISTERS = {feed.table: feed for feed in FEEDS if feed.register}


class Landing:
    """Read-only access to the tables in a directory.

    A table is either a versioned table committed by the loader or a Parquet dataset ``<table>.parquet``,
    so a load's output directory can be the input of any other job. The loader retains every extract of a
    register, so reads deduplicate to the latest record per id to prevent join fan-out.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        warehouse = Warehouse(spark, folder)
        self._folder = warehouse.folder
        self._loaded = warehouse.snapshot()
        self._opened: dict[str, DataFrame] = {}

    def with_tables(self, **tables: DataFrame) -> "Landing":
        """Return a copy with the named tables overridden by the given DataFrames."""
        landing_copy = copy.copy(self)
        landing_copy._opened = self._opened | tables
        return landing_copy

    def has(self, name: str) -> bool:
        return (
            name in self._opened
            or self.is_versioned(name)
            or self._folder.has(f"{name}.parquet")
        )

    def is_versioned(self, name: str) -> bool:
        """Return whether the table was committed by a job, as opposed to being a plain Parquet dataset."""
        return name in self._loaded.tables

    def paths(self, name: str) -> list[str]:
        """Return the paths that hold the table's data."""
        if self.is_versioned(name):
            return list(self._loaded.tables[name].folders)
        return [self._folder / f"{name}.parquet"]

    def state(self, name: str) -> list[str] | str | None:
        """Return a change-detection token: a versioned table's directories, otherwise a file listing fingerprint."""
        if self.is_versioned(name):
            return self.paths(name)
        return (
            fingerprint(list_files(self.spark, self.paths(name)).drop("content"))
            if self.has(name)
            else None
        )

    def rows_in(self, name: str, folders: Iterable[str]) -> DataFrame:
        """Read the given data directories of a versioned table, which may belong to earlier versions."""
        return (
            self._loaded.tables[name]
            .with_folders(folders)
            .scan(self.spark)
            .select(*INPUT_SCHEMAS[name])
        )

    def growing_folder(self, name: str) -> str | None:
        """Return the table's path if it is a plain Parquet directory that files can be appended to, else None."""
        dataset = f"{name}.parquet"
        return (
            self._folder / dataset
            if not self.is_versioned(name) and self._folder.is_folder(dataset)
            else None
        )

    def table(self, name: str) -> DataFrame:
        """Return a table by name. Its files are listed once, so all steps of a job see the same rows."""
        if name in _OPTIONAL and not self.has(name):
            log.warning("%s has no %s; going on without any", self._folder.path, name)
            return create_empty_df(self.spark, INPUT_SCHEMAS[name])
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        if not self.is_versioned(name):
            return self.spark.read.schema(to_ddl(schema)).parquet(*self.paths(name))
        df = (
            get_latest_records(self._loaded, _REGISTERS[name])
            if name in _REGISTERS
            else self._loaded.read(name)
        )
        return df.select(*schema)

    @property
    def operators(self) -> DataFrame:
        return self.table(OPERATORS.table)

    @property
    def facilities(self) -> DataFrame:
        return self.table(FACILITIES.table)

    @property
    def enrollment(self) -> DataFrame:
        return self.table(ENROLLMENT.table)

    @property
    def claims(self) -> DataFrame:
        return self.table(CLAIMS.table)

    @property
    def inspections(self) -> DataFrame:
        return self.table(INSPECTIONS.table)

    @property
    def license_changes(self) -> DataFrame:
        return self.table("license_changes")

    @property
    def facility_changes(self) -> DataFrame:
        return self.table("facility_changes")

    @property
    def region_aliases(self) -> DataFrame:
        return self.table("region_aliases")
