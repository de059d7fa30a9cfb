"""Reading and replacing the stored postings table in a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# SQLSTATE codes databases use for "table does not exist".
MISSING_TABLE_STATES = {"42X05", "42P01", "42S02", "42704"}


def _sql_states(exc: BaseException) -> set[str]:
    states = set()
    java = getattr(exc, "java_exception", None)
    while java is not None:
        get_state = getattr(java, "getSQLState", None)
        if get_state is not None:
            try:
                state = get_state()
            except Exception:
                state = None
            if state:
                states.add(str(state))
        java = java.getCause()
    return states


def read_or_empty(spark: SparkSession, url: str, table: str, schema: str, properties: dict,
                  partition_column: str | None = None, lower: int = 0, upper: int = 0,
                  num_partitions: int = 1) -> DataFrame:
    """The whole table, read in ``num_partitions`` parallel ranges of ``partition_column``.

    Only "table does not exist" gives an empty table with ``schema``; refused
    credentials, lost connections and every other failure propagate, so a later
    replace can never erase history because a read failed.
    """
    try:
        if partition_column:
            df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                                 numPartitions=num_partitions, properties=properties)
        else:
            df = spark.read.jdbc(url, table, properties=properties)
        df.schema  # resolving the schema contacts the database now, not at the first action
        return df
    except Exception as exc:
        if _sql_states(exc) & MISSING_TABLE_STATES:
            return spark.createDataFrame([], schema)
        raise


def replace_table(df: DataFrame, url: str, table: str, staging_table: str, properties: dict) -> None:
    """Replace ``table`` with ``df``: write a full staging copy first, then overwrite the target from it.

    The staging table stays until the replace has succeeded, so a failure part way
    still leaves a complete copy of the new version in the database.
    """
    df.write.jdbc(url, staging_table, mode="overwrite", properties=properties)
    staged = df.sparkSession.read.jdbc(url, staging_table, properties=properties)
    staged.write.jdbc(url, table, mode="overwrite", properties=properties)
