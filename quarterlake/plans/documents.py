"""Metrics computed straight from the raw JSON files, without the warehouse.

These are the notebook's analyses: totals found by key name at any depth
(:mod:`quarterlake.operators.extract`) per file, then grouped by the path
keys (national or state layout, period). Inputs are the delivery log
``json_files``; each function keeps the latest version of every path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.functions.columns import guarded_ratio, quarter_end, quarter_start, top_k
from quarterlake.operators.extract import (json_brand_counts, json_deep_totals, json_first_registered,
                                           json_named_amounts)
from quarterlake.functions.json_values import strip_text
from quarterlake.operators.flatten import parse_files, rows_of
from quarterlake.schemas import NATIONAL, TYPE_COLUMNS
from quarterlake.sources.deliveries import file_tree, scan_json_tree
from quarterlake.sources.exports import write_matrix_csv

TXN = "aggregated/transaction"
INS = "aggregated/insurance"
USER = "aggregated/user"


def _valid_period(files: DataFrame) -> DataFrame:
    return files.where((F.col("year") != 0) & F.col("quarter").between(1, 4))


def _file_totals(deliveries: DataFrame, dataset: str, national: bool) -> DataFrame:
    """Deep totals per file of one layout, with the file's path keys."""
    files = scan_json_tree(deliveries, dataset)
    files = files.where(F.col("state") == NATIONAL) if national else files.where(F.col("state") != NATIONAL)
    totals = json_deep_totals(files)
    return files.select("path", "state", "year", "quarter").join(totals, "path")


def national_series(deliveries: DataFrame) -> DataFrame:
    """National quarterly amount and count from the national transaction files, in time order."""
    files = _valid_period(_file_totals(deliveries, TXN, national=True))
    return (files.select(F.col("path").alias("file"), "year", "quarter", "amount", "count",
                         quarter_start().alias("period"))
            .orderBy("period", "file"))


def quarterly_moving_average(deliveries: DataFrame) -> DataFrame:
    """National amount on a gap-free quarter axis with a trailing four-quarter mean.

    The axis is generated with ``sequence`` between the first and last
    quarter present; the ordered window then runs over one row per quarter.
    """
    series = national_series(deliveries)
    per_q = series.groupBy("period").agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount"),
                                         F.sum(F.coalesce("count", F.lit(0.0))).alias("count"))
    bounds = per_q.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    axis = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 3 MONTHS"))).alias("period"))
    filled = (axis.join(per_q, "period", "left")
              .select("period", F.coalesce("amount", F.lit(0.0)).alias("amount"),
                      F.coalesce("count", F.lit(0.0)).alias("count")))
    w = Window.orderBy("period").rowsBetween(-3, 0)
    return (filled.withColumn("amount_ma4", F.avg("amount").over(w))
            .select(quarter_end(F.col("period")).alias("period"), "amount", "count", "amount_ma4")
            .orderBy("period"))


def state_type_totals(deliveries: DataFrame, state: str) -> DataFrame:
    """Amount per type, extracted schema-free from one state's transaction files."""
    files = scan_json_tree(deliveries, TXN).where(F.col("state") == state)
    files = files.where(F.col("path").contains("/state/"))
    named = json_named_amounts(files, ("amount", "count"))
    return (named.groupBy("type").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
            .orderBy(F.desc("amount"), "type"))


def state_document_totals(deliveries: DataFrame) -> DataFrame:
    """Deep amount per state over its transaction files (missing as 0)."""
    files = _file_totals(deliveries, TXN, national=False)
    return (files.groupBy("state").agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount"))
            .orderBy(F.desc("amount"), "state"))


def quarter_registrations(deliveries: DataFrame, year: int = 2020, quarter: int = 1) -> DataFrame:
    """Registered users per state for one quarter, from the state user files."""
    files = (scan_json_tree(deliveries, USER).where(F.col("state") != NATIONAL)
             .where((F.col("year") == year) & (F.col("quarter") == quarter)))
    reg = json_first_registered(files)
    return (files.select("path", "state").join(reg, "path")
            .groupBy("state").agg(F.sum(F.coalesce("registered", F.lit(0.0))).alias("registered"))
            .orderBy(F.desc("registered"), "state"))


def json_brand_totals(deliveries: DataFrame) -> DataFrame:
    """Brand user counts over the national user files."""
    files = scan_json_tree(deliveries, USER).where(F.col("state") == NATIONAL)
    return json_brand_counts(files)


def insurance_share_series(deliveries: DataFrame) -> DataFrame:
    """National insurance amount as a share of transaction amount per quarter."""
    def side(dataset, name):
        files = _valid_period(_file_totals(deliveries, dataset, national=True))
        return (files.groupBy(quarter_start().alias("period"))
                .agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias(name)))
    ins, txn = side(INS, "insurance_amount"), side(TXN, "transaction_amount")
    out = ins.join(txn, "period", "full").select(
        "period", F.coalesce("insurance_amount", F.lit(0.0)).alias("insurance_amount"),
        F.coalesce("transaction_amount", F.lit(0.0)).alias("transaction_amount"))
    return (out.withColumn("insurance_share", guarded_ratio(F.col("insurance_amount"), F.col("transaction_amount")))
            .orderBy("period"))


def state_penetration_outer(deliveries: DataFrame) -> DataFrame:
    """Insurance versus transaction amount per state, keeping one-sided states.

    Empty when either dataset has no state file at all.
    """
    ins_files = _file_totals(deliveries, INS, national=False)
    txn_files = _file_totals(deliveries, TXN, national=False)
    ins = ins_files.groupBy("state").agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("insurance_amount"))
    txn = txn_files.groupBy("state").agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias("transaction_amount"))
    out = ins.join(txn, "state", "full").select(
        "state", F.coalesce("insurance_amount", F.lit(0.0)).alias("insurance_amount"),
        F.coalesce("transaction_amount", F.lit(0.0)).alias("transaction_amount"))
    out = out.withColumn("penetration", guarded_ratio(F.col("insurance_amount"), F.col("transaction_amount")))
    return (out.where(ins_files.exists() & txn_files.exists())
            .orderBy(F.desc("penetration"), "state"))


def top_states_type_matrix(deliveries: DataFrame, k: int = 12) -> DataFrame:
    """Schema-free amounts per type for the ``k`` states with most document amount.

    The ``k`` chosen states form a bounded side that is broadcast into the
    join with the per-state type sums.
    """
    ranked = top_k(state_document_totals(deliveries), "amount", ["state"], k)
    w = Window.orderBy(F.desc_nulls_first("amount"), "state")
    chosen = ranked.withColumn("rank", F.row_number().over(w).cast("int")).select("state", "rank")
    files = scan_json_tree(deliveries, TXN).where(F.col("state") != NATIONAL)
    named = json_named_amounts(files).join(files.select("path", "state"), "path")
    cells = [F.coalesce(F.sum(F.when(F.col("type") == t, F.coalesce("amount", F.lit(0.0)))), F.lit(0.0)).alias(n)
             for n, t in TYPE_COLUMNS]
    sums = named.join(F.broadcast(chosen.select("state")), "state", "left_semi").groupBy("state").agg(*cells)
    return (F.broadcast(chosen).join(sums, "state", "left")
            .select("state", "rank", *[F.coalesce(n, F.lit(0.0)).alias(n) for n, _ in TYPE_COLUMNS])
            .orderBy("rank"))


def national_type_amounts(deliveries: DataFrame) -> DataFrame:
    """(period, type, amount) pairs of the national transaction files.

    They are the rows that the files load into the fact table. Files that give none,
    since their layout has drifted, are searched for named amounts at any depth.
    """
    files = _valid_period(file_tree(deliveries, TXN).where((F.col("state") == NATIONAL) & F.col("valid")))
    parsed = parse_files(files, [TXN])
    rows = rows_of(parsed, TXN).select(quarter_start().alias("period"), F.col("transaction_type").alias("type"), "amount")
    silent = files.join(parsed.where(F.size("rows") == 0).select("path"), "path", "left_semi")
    named = json_named_amounts(silent, ("amount", "count", "amt")).join(silent.select("path", quarter_start().alias("period")), "path")
    return rows.unionByName(named.select("period", "type", "amount")) \
        .select("period", strip_text(F.col("type")).alias("type"), "amount").where(F.col("type").isNotNull())


def document_type_series(deliveries: DataFrame, path: str) -> DataFrame:
    """National amount and share per quarter and transaction type; the amounts are saved as a CSV matrix.

    Types are those found in the files, and every quarter found has a row for each of
    them, 0 where it lacks the type. The CSV at ``path`` (which must be new) has a
    line for each quarter and a column for each type.
    """
    sums = national_type_amounts(deliveries).groupBy("period", "type").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")).persist()
    types = [r["type"] for r in sums.select("type").distinct().orderBy("type").collect()]
    cells = [F.coalesce(F.sum(F.when(F.col("type") == t, F.col("amount"))), F.lit(0.0)).alias(f"t{i}") for i, t in enumerate(types)]
    matrix = sums.groupBy("period").agg(F.sum("amount").alias("total"), *cells)
    write_matrix_csv(matrix.drop("total"), "period", types, path)
    sums.unpersist()
    pairs = F.array(*[F.struct(F.lit(t).alias("type"), F.col(f"t{i}").alias("amount")) for i, t in enumerate(types)]) \
        .cast("array<struct<type:string,amount:double>>")
    return (matrix.select("period", "total", F.explode(pairs).alias("cell")).select("period", "total", "cell.*")
            .select("period", "type", "amount", guarded_ratio(F.col("amount"), F.col("total")).alias("share")).orderBy("period", "type"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result as one CSV data set with a header row (replacing ``path``)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def national_series_export(spark, deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Write the smoothed national series as CSV and return it read back with its schema."""
    ma = quarterly_moving_average(deliveries)
    path = f"{out_dir.rstrip('/')}/national_series_ma4"
    write_csv(ma.coalesce(1).sortWithinPartitions("period"), path)
    return spark.read.schema(ma.schema).option("header", True).csv(path).orderBy("period")


def notebook_exports(spark, deliveries: DataFrame, out_dir: str, state: str | None = None) -> DataFrame:
    """Run the notebook's schema-free analyses over the raw files and save each as CSV.

    Returns one row per exported table: name, path and rows written. The
    state-level type totals use ``state``, by default the state with the
    largest document amount.
    """
    out = out_dir.rstrip("/")
    tables = {
        "national_series": national_series(deliveries),
        "national_series_ma4": quarterly_moving_average(deliveries),
        "state_document_totals": state_document_totals(deliveries),
        "device_brands": json_brand_totals(deliveries),
        "insurance_share_series": insurance_share_series(deliveries),
        "state_penetration": state_penetration_outer(deliveries),
        "quarter_registrations": quarter_registrations(deliveries),
        "top_states_type_matrix": top_states_type_matrix(deliveries),
    }
    if state is None:
        first = top_k(state_document_totals(deliveries), "amount", ["state"], 1).collect()
        state = first[0]["state"] if first else None
    if state is not None:
        tables["state_type_totals"] = state_type_totals(deliveries, state)
    rows = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        write_csv(df, path)
        n = spark.read.option("header", True).csv(path).count()
        rows.append((name, path, n))
    return spark.createDataFrame(rows, "name string, path string, rows bigint")
