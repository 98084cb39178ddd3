"""What restated files changed in the figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.operators.flatten import OUTPUT_COLUMNS, parse_files
from quarterlake.sources.deliveries import is_json_object, with_path_keys

#: The number fields of a flattened row.
NUMBERS = ("n1", "n2", "d1")
#: Percentages don't add up to anything.
NO_TOTAL = {"user_percentage"}


def restatement_impact(deliveries: DataFrame) -> DataFrame:
    """Each measure's total in the first and in the latest delivery of every restated file.

    A file is restated if it was delivered at more than one time; deliveries in
    between don't count, nor do copies. Both versions are flattened side by side, as
    rows of one table. One that is skipped or fails gives no rows, so its totals are 0.

    Files are narrowed down to restated ones by one aggregation by path, before
    anything is parsed; totals are summed inside each file's row.
    """
    ends = deliveries.groupBy("path").agg(
        F.min(F.struct("modified_at", "content")).alias("first"), F.max(F.struct("modified_at", "content")).alias("latest")) \
        .where(F.col("first.modified_at") < F.col("latest.modified_at"))
    versions = with_path_keys(ends).select(
        "dataset", "path", "state", "year", "quarter", F.col("first.modified_at").alias("first_at"),
        F.col("latest.modified_at").alias("latest_at"), F.posexplode(F.array("first.content", "latest.content")).alias("version", "content"))
    parsed = parse_files(versions.withColumn("valid", is_json_object(F.col("content"))))

    def total(field: str) -> Column:
        return F.aggregate("rows", F.lit(0.0), lambda sum_, row: sum_ + F.coalesce(row[field].cast("double"), F.lit(0.0)))

    measures = None
    for dataset, columns in OUTPUT_COLUMNS.items():
        pairs = F.array(*[F.struct(F.lit(name).alias("measure"), total(field).alias("total"))
                          for name, field, _ in columns if field in NUMBERS and name not in NO_TOTAL])
        here = F.col("dataset") == dataset
        measures = F.when(here, pairs) if measures is None else measures.when(here, pairs)
    keys = ["dataset", "path", "state", "year", "quarter", "first_at", "latest_at", "measure"]
    of = lambda version: F.sum(F.when(F.col("version") == version, F.col("total")).otherwise(0.0))
    return (parsed.select("*", F.explode(measures).alias("m")).select("*", "m.*").groupBy(*keys)
            .agg(of(0).alias("first_total"), of(1).alias("latest_total"))
            .withColumn("change", F.col("latest_total") - F.col("first_total")))
