"""Delivery coverage of the JSON file tree.

Shows, per dataset and quarter, how complete the deliveries are: how many
states sent a file, how many states known to the dataset did not, whether
the national file came, and how many files were restated or first arrived
late. It reads only paths and delivery times, never the file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.columns import quarter_end, quarter_start
from quarterlake.schemas import NATIONAL
from quarterlake.sources.deliveries import with_path_keys

LATE_AFTER_DAYS = 75


def state_coverage(deliveries: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per (dataset, year, quarter): states delivered and missing, national file, restated and late files.

    ``states_missing`` counts states that deliver to the dataset in some
    quarter but not in this one. A file is *restated* when it was delivered
    with more than one distinct ``modified_at``, and *late* when its first
    delivery came more than ``late_after_days`` after the quarter ended.
    Only quarters with a numeric year and quarter 1-4 are reported.
    """
    per_path = (deliveries.groupBy("path")
                .agg(F.min("modified_at").alias("first_at"),
                     F.countDistinct("modified_at").alias("versions")))
    files = with_path_keys(per_path).where((F.col("year") != 0) & F.col("quarter").between(1, 4))
    ends = quarter_end(quarter_start())
    deadline = F.date_add(ends, late_after_days)
    is_state = F.col("state") != NATIONAL
    per_quarter = files.groupBy("dataset", "year", "quarter").agg(
        F.countDistinct(F.when(is_state, F.col("state"))).alias("states_delivered"),
        F.max((~is_state).cast("int")).cast("boolean").alias("national_delivered"),
        F.count_if(F.col("versions") > 1).alias("files_restated"),
        F.count_if(F.to_date("first_at") > deadline).alias("files_late"),
        F.count(F.lit(1)).alias("files"))
    known = (files.where(is_state).groupBy("dataset")
             .agg(F.countDistinct("state").alias("_known")))
    return (per_quarter.join(known, "dataset", "left")
            .select("dataset", "year", "quarter", "files", "states_delivered",
                    (F.coalesce("_known", F.lit(0)) - F.col("states_delivered")).alias("states_missing"),
                    "national_delivered", "files_restated", "files_late")
            .orderBy("dataset", "year", "quarter"))
