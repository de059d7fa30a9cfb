"""Publishing DataFrames in the catalog so that readers never see them half-written or missing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from jobpulse.sources import store


def publish_table(df: DataFrame, name: str, location_root: str) -> str:
    """Create or replace ``name`` in the catalog with the rows of ``df``; returns where they are.

    The rows are first written as a new committed version under ``location_root/name``; then
    the catalog entry, a view of the current version, is replaced in one step, whether or not
    the columns changed. Only a plain table that has the name from elsewhere is renamed first.
    """
    spark = df.sparkSession
    version = store.publish(df, f"{location_root.rstrip('/')}/{name}")
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"ALTER TABLE `{name}` RENAME TO `{name}_{uuid.uuid4().hex[:8]}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{version}`")
    return version


def table_rows(spark, name: str) -> int:
    return spark.table(f"`{name}`").count()
