"""Repair of loaded fact tables: double loads removed, rows without a quarter set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.sources.tables import read_table, table_path

MEASURES = {"count", "amount", "user_count", "user_percentage", "registered_users", "app_opens"}
REPORT = "table_name string, input_rows bigint, quarantined_rows bigint, repeated_rows bigint, clean_rows bigint, conflicting_keys bigint"


def repair_table(spark: SparkSession, table: DataFrame, name: str, root: str) -> tuple:
    """Write ``table`` as ``<root>/clean/<name>.parquet``, and what has no valid quarter below ``<root>/quarantine``."""
    valid = F.coalesce((F.col("year") != 0) & F.col("quarter").between(1, 4), F.lit(False))
    table.where(valid).distinct().write.mode("errorifexists").parquet(table_path(f"{root}/clean", name))
    table.where(~valid).write.mode("errorifexists").parquet(table_path(f"{root}/quarantine", name))
    clean = spark.read.schema(table.schema).parquet(table_path(f"{root}/clean", name))
    kept, set_aside = clean.count(), spark.read.schema(table.schema).parquet(table_path(f"{root}/quarantine", name)).count()
    keys = [c for c in table.columns if c not in MEASURES]
    conflicts = clean.groupBy(*keys).count().where(F.col("count") > 1).count()
    rows = table.count()
    return name, rows, set_aside, rows - set_aside - kept, kept, conflicts


def repair_fact_tables(spark: SparkSession, base_dir: str, names: list[str], root: str) -> DataFrame:
    """Repair the tables ``names`` of ``base_dir`` into the new folder ``root``; one row for each says what changed.

    Of rows equal in every column one stays; rows that share all keys but differ in
    a measure all stay and are counted as conflicts, since nothing tells which one is
    right. ``<root>/clean`` has the layout of ``base_dir``, so every job runs on it as
    it is, and repairing it again changes nothing. The input is left alone.
    """
    return spark.createDataFrame([repair_table(spark, read_table(spark, base_dir, n), n, root) for n in names], REPORT)
