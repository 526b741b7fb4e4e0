import logging

import pytest

from rollcall.plans.versions.changes import claims_delete_restore
from rollcall.plans.versions.layout import clustered_month_read
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS
from tests.support.compare import collect_row_counts
from tests.support.tables import claim, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    claims = [
        claim("F1", month, 5)
        for month in ("2025-07", "2025-07", "2025-10", "2025/07", None)
    ]
    return write_tables(tmp_path_factory.mktemp("claims"), raw_subsidy_claims=claims)


def test_load_delete_and_restore_each_commit_a_readable_version(
    spark, data_dir, warehouse, out_dir
):
    claims_delete_restore(spark, data_dir, out_dir)
    history = [
        (snapshot.statement.split()[0], snapshot.read(CLAIMS.table).count())
        for snapshot in warehouse.history()
    ]
    assert history == [("RESTORE", 5), ("DELETE", 3), ("LOAD", 5)]


@pytest.mark.parametrize(("month", "rows"), [("2025-07", 2), ("2025/07", 1)])
def test_month_read_prunes_to_one_partition_and_table_retains_all_rows(
    spark, data_dir, warehouse, out_dir, caplog, month, rows
):
    with caplog.at_level(logging.INFO, "rollcall"):
        assert clustered_month_read(spark, data_dir, out_dir, month).count() == rows
    assert "1 of 3 stored files" in caplog.text
    assert collect_row_counts(
        warehouse.read(CLAIMS.table).drop("date_key")
    ) == collect_row_counts(Landing(spark, data_dir).claims)
