"""Full warehouse rebuild, from the raw tables to the dashboard marts."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from isobeat.concurrency import map_concurrently, run_concurrently
from isobeat.operators.frames import union_with_source
from isobeat.plans.cleanse_stage import CLEANSE_INPUTS
from isobeat.plans.dimension_stage import DIMENSION_INPUTS
from isobeat.plans.mart_stage import create_namespaces, publish_all, register
from isobeat.plans.star import build_star
from isobeat.quality.keys import report_orphans, report_primary_keys
from isobeat.warehouse.model import Warehouse
from isobeat.warehouse.tables import TABLES, get_tables_for_stages

logger = logging.getLogger(__name__)


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the entire warehouse and return the row count of each published table.

    Key violations are logged and written under ``audit``, but do not fail the build. Each table is
    replaced atomically, so an interrupted job can safely be rerun.
    """
    return rebuild_all(Warehouse(spark, data_dir, output_dir))


def rebuild_all(warehouse: Warehouse) -> DataFrame:
    """Run all four stages and the key audits, and return row counts by table name."""
    spark = warehouse.spark
    warehouse.check_inputs([*CLEANSE_INPUTS, *DIMENSION_INPUTS])
    create_namespaces(warehouse)
    star_tables = get_tables_for_stages("cleanse", "dimension", "fact")
    build_star(warehouse, star_tables, replace=star_tables, enforce_keys=False)
    map_concurrently(spark, partial(register, warehouse), star_tables)
    run_concurrently(
        spark,
        lambda: publish_all(warehouse),
        lambda: _log_key_violations(
            report_primary_keys(warehouse).filter("missing_key_rows + surplus_rows > 0")
        ),
        lambda: _log_key_violations(report_orphans(warehouse)),
    )
    row_counts = {
        name: spark.table(warehouse.catalog_name(name)).agg(
            lit(definition.stage).alias("stage"), count("*").alias("row_count")
        )
        for name, definition in TABLES.items()
    }
    return union_with_source(row_counts)


def _log_key_violations(violations: DataFrame) -> None:
    """Log each violation. Safe to collect, as there is at most one row per key constraint."""
    for violation in violations.collect():
        logger.warning("key violation: %s", violation.asDict())
