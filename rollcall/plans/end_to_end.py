"""Restartable end-to-end pipeline from staged CSV files to the published audit."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.checks import require_same_count
from rollcall.parallel import run_concurrently
from rollcall.plans.ingest.loads import run_load
from rollcall.plans.ingest.policies import LoadOptions, ResendPolicy
from rollcall.plans.program import PERSISTENT_MONTHS
from rollcall.plans.star.model import update_entity_dimensions
from rollcall.plans.star.refresh import (
    build_refreshable_star,
    is_refreshable,
    refresh_claims_fact,
)
from rollcall.plans.star.tables import DIM_FACILITY, DIM_OPERATOR, FACT_CLAIMS_REFRESHED
from rollcall.plans.star.views import publish_capacity_audit
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.sources.schemas import CLAIMS, FACILITIES, OPERATORS
from rollcall.storage.warehouse import Warehouse

_MODELLED_FEEDS = (OPERATORS, FACILITIES, CLAIMS)


def _star_is_current(warehouse: Warehouse) -> bool:
    current = warehouse.snapshot()
    if not is_refreshable(current):
        return False
    last_refresh = warehouse.snapshot(current.marks[FACT_CLAIMS_REFRESHED]["version"])
    return all(
        current.tables[feed.table] == last_refresh.tables[feed.table]
        for feed in _MODELLED_FEEDS
    )


def _build_or_refresh_star(warehouse: Warehouse, aliases: DataFrame) -> None:
    landing = Landing(warehouse.spark, warehouse.folder.path).with_tables(
        region_aliases=aliases
    )
    with warehouse.transaction("BUILD star") as tx:
        if is_refreshable(tx):
            update_entity_dimensions(tx, landing)
            refresh_claims_fact(warehouse, tx, landing.claims)
        else:
            build_refreshable_star(tx, landing)
        run_concurrently(
            tx.spark,
            partial(
                require_same_count,
                DIM_OPERATOR,
                landing.operators,
                tx.read(DIM_OPERATOR).filter("is_current"),
            ),
            partial(
                require_same_count,
                DIM_FACILITY,
                landing.facilities,
                tx.read(DIM_FACILITY),
            ),
        )


@job
def files_to_audit(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    aliases_dir: str | None = None,
    view_prefix: str = "staged_",
    min_months: int = PERSISTENT_MONTHS,
) -> DataFrame:
    """Load staged CSV files into the landing tables, build the star schema and publish the capacity audit.

    The latest upload of each file is used, and malformed records are quarantined. Each layer is validated
    against the previous one and committed separately, so a restart resumes after the last completed
    layer. Subsequent loads preserve surrogate keys and rewrite only the affected month partitions.
    ``region_aliases`` is read from ``aliases_dir``, which defaults to ``source_dir``.
    """
    warehouse = run_load(
        spark,
        source_dir,
        out_dir,
        LoadOptions(on_error="CONTINUE", resent=ResendPolicy.REPLACE),
    )
    if not _star_is_current(warehouse):
        _build_or_refresh_star(
            warehouse, Landing(spark, aliases_dir or source_dir).region_aliases
        )
    audit = publish_capacity_audit(warehouse, view_prefix, min_months)
    return audit.withColumnRenamed("capacity_in_force", "capacity").drop(
        "est_excess_value"
    )
