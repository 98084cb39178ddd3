"""The JSON delivery log and the file tree it describes.

``json_files(path, modified_at, content)`` records every delivery of a file
of the tree; a path may be delivered more than once (identical copies, or
restatements with a later ``modified_at``). The tree as it stands keeps the
latest delivery of each path.

Paths follow two layouts below ``data/<dataset>/country/india/``:
``<year>/<file>`` for national files (state ``'All'``) and
``state/<state>/<year>/<file>`` for state files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.schemas import COUNTRY, DATASET_TABLES, NATIONAL

_ALL_DATASETS = "|".join(re.escape(d) for d in DATASET_TABLES)


def _path_regex(dataset: str | None) -> str:
    ds = re.escape(dataset) if dataset else f"(?:{_ALL_DATASETS})"
    return rf"^data/({ds})/country/india/(?:state/([^/]+)/)?([^/]+)/([^/]+\.json)$"


def latest_file_versions(deliveries: DataFrame) -> DataFrame:
    """One row per path: latest ``modified_at``, its content, and the number of deliveries.

    A single aggregation keyed by path; its partial (map-side) step already
    drops older copies within each input split, so restatements cost one
    shuffle of the surviving rows.
    """
    return (deliveries.groupBy("path")
            .agg(F.max("modified_at").alias("modified_at"),
                 F.max_by("content", "modified_at").alias("content"),
                 F.count(F.lit(1)).alias("copies")))


def _digits_or_zero(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]+$"), F.coalesce(c.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def with_path_keys(files: DataFrame, dataset: str | None = None) -> DataFrame:
    """Keep files of the tree layout (``.json`` names) and add their path keys.

    Adds ``dataset, country, state, year, quarter``; a non-numeric year
    folder or file name gives 0.
    """
    rx = _path_regex(dataset)
    state_dir = F.regexp_extract("path", rx, 2)
    year_dir = F.regexp_extract("path", rx, 3)
    file_name = F.regexp_extract("path", rx, 4)
    return (files.where(F.col("path").rlike(rx))
            .withColumn("dataset", F.regexp_extract("path", rx, 1))
            .withColumn("country", F.lit(COUNTRY))
            .withColumn("state", F.when(state_dir == "", F.lit(NATIONAL)).otherwise(state_dir))
            .withColumn("year", _digits_or_zero(year_dir))
            .withColumn("quarter", _digits_or_zero(F.regexp_replace(file_name, r"\.json$", ""))))


def is_json_object(content: Column) -> Column:
    """Whether the text is exactly one JSON object without duplicate keys.

    The parser stops at the end of the first value. Text behind it breaks the
    JSON once the content stands inside an array and inside an object.
    """
    within = [F.concat(F.lit(a), content, F.lit(b)) for a, b in (("[", "]"), ('{"x":', "}"))]
    return (content.rlike(r"^[\s]*\{") & F.try_parse_json(within[0]).isNotNull()
            & F.try_parse_json(within[1]).isNotNull())


def file_tree(deliveries: DataFrame, dataset: str | None = None) -> DataFrame:
    """Latest version of each ``.json`` file of the tree, with keys and validity.

    The path filter refers only to the grouping key, so Catalyst applies it
    before the shuffle of :func:`latest_file_versions`.
    """
    tree = with_path_keys(latest_file_versions(deliveries), dataset)
    return tree.withColumn("valid", is_json_object(F.col("content")))


def scan_json_tree(deliveries: DataFrame, dataset: str) -> DataFrame:
    """The dataset's parseable JSON-object files with country, state, year and quarter."""
    return (file_tree(deliveries, dataset).where("valid")
            .select("dataset", "path", "country", "state", "year", "quarter", "content"))


LATEST_FILE_VERSIONS_SQL = """
SELECT path, max(modified_at) AS modified_at, arg_max(content, modified_at) AS content, count(*) AS copies
FROM json_files GROUP BY path
"""
