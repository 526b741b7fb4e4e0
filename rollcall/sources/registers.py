"""Materialize a register's current records so its extracts are deduplicated once per load, not on every read.

The records are stored with a hash identifying their source extracts. If anything other than a load modifies those
extracts, the hash no longer matches and the records are recomputed, so reads are never stale.
"""

from hashlib import sha256

from pyspark.sql import DataFrame

from rollcall.operators.groups import latest_per_key
from rollcall.sources.schemas import RECORD_POSITION, Feed
from rollcall.storage.warehouse import Snapshot, Transaction


def _current_table_name(register: Feed) -> str:
    return f"{register.table}_current"


def _hash_folder_paths(folders: list[str]) -> str:
    """Hash only the last two components of each path, so a moved or cloned warehouse has the same digest."""
    return sha256(
        " ".join(part for folder in folders for part in folder.split("/")[-2:]).encode()
    ).hexdigest()


def get_latest_records(snapshot: Snapshot, register: Feed) -> DataFrame:
    """Return the latest record per id, skipping extracts already merged into the materialized table."""
    name = _current_table_name(register)
    extracts = snapshot.tables[register.table]
    num_merged, digest = snapshot.marks.get(name, (0, None))
    if name not in snapshot.tables or digest != _hash_folder_paths(
        extracts.folders[:num_merged] + snapshot.tables[name].folders
    ):
        df = snapshot.read(register.table)
    elif new_folders := extracts.folders[num_merged:]:
        df = snapshot.read(name).unionByName(
            extracts.with_folders(new_folders).scan(snapshot.spark)
        )
    else:
        return snapshot.read(name)
    order_columns = [column for column in RECORD_POSITION if column in df.columns]
    return latest_per_key(
        df.dropna(subset=[register.id_column]), [register.id_column], order_columns
    )


def store_current_records(tx: Transaction, register: Feed) -> None:
    """Refresh the materialized current records with the extracts loaded by the transaction."""
    name = _current_table_name(register)
    extract_folders = tx.tables[register.table].folders
    tx.replace(name, get_latest_records(tx, register))
    tx.marks[name] = [
        len(extract_folders),
        _hash_folder_paths(extract_folders + tx.tables[name].folders),
    ]
