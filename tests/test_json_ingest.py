"""Flatteners, audit and schema-free extraction against plain-Python references."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarterlake.operators.extract import (json_brand_counts, json_deep_totals, json_first_registered,
                                           json_named_amounts)
from quarterlake.schemas import DELIVERY_SCHEMA
from quarterlake.sources.deliveries import scan_json_tree
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _log(spark, folder):
    return spark.read.parquet(f"{folder}/json_files.parquet")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_named_amounts(spark):
    """Hand-made documents: what counts as an amount, and names at any depth."""
    docs = [("a", '{"name":"top","count":3,"in":[{"name":"low","amount":"2.5"},{"name":"other","amt":9}]}'),
            ("b", '{"d":{"name":"x","count":1,"value":4}}'), ("c", '{"d":{"label":"y","amount":1}}')]
    files = spark.createDataFrame(docs, "path string, content string")
    assert_same_rows(json_named_amounts(files).collect(),
                     [("a", "top", None), ("a", "low", 2.5), ("b", "x", 4.0)], "default keys")
    assert ("a", "other", 9.0) in [tuple(r) for r in json_named_amounts(files, ("amt",)).collect()]


def test_brand_counts(spark):
    """Hand-made documents: brands add up over files, a missing figure counts as 0."""
    docs = [("a", '{"u":[{"brand":" Alpha ","count":2},{"brand":"Beta","total":5}]}'),
            ("b", '{"deep":{"er":[{"brand":"Alpha","value":"3"},{"brand":"Gamma","percentage":0.5}]}}')]
    files = spark.createDataFrame(docs, "path string, content string")
    assert_same_rows(json_brand_counts(files).collect(), [("Alpha", 5.0), ("Beta", 5.0), ("Gamma", 0.0)], "brands")


def test_deep_document(spark):
    """A document of 30 levels is read to its end."""
    text = '{"d":' * 29 + '{"amount":7}' + "}" * 29
    row = json_deep_totals(spark.createDataFrame([("p", text)], "path string, content string")).first()
    assert row.amount == 7.0


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1} xyz', False), ('{"a":1}{"b":2}', False), ('{"a":1}}', False),
    ('{"a":1},{"b":2}', False), ('[{"a":1}]', False), ('{"a":1', False)])
def test_one_object_only(spark, text, valid):
    from quarterlake.sources.deliveries import is_json_object
    row = spark.createDataFrame([(text,)], "c string").select(is_json_object(F.col("c")).alias("ok")).first()
    assert row.ok is valid


# --- hand-made files ---------------------------------------------------------------
# Made-up deliveries for the edge cases; none of the figures are real.
EDGE = [
    ("data/aggregated/transaction/country/india/state/a & b+c/2021/1.json",
     '{"data":{"transactionData":[{"paymentInstruments":[{},{"count":null,"amount":2.5}]}]}}'),
    ("data/aggregated/transaction/country/india/2021/notes.txt", "checked"),
    ("data/aggregated/transaction/country/india/misc/x.json", '{"data":{"transactionData":[]}}'),
    ("data/aggregated/transaction/country/india/2021/2.json", '{"data":{"transactionData":[{"name":"x",'),
    ("data/aggregated/transaction/country/india/2021/3.json", "null"),
    ("data/aggregated/transaction/country/india/2021/4.json", '{"data":{"transactionData":null}}'),
    ("data/aggregated/transaction/country/india/2022/1.json",
     '{"data":{"transactionData":[{"name":"t","paymentInstruments":[{"count":1,"amount":"n/a"}]}]}}'),
    ("data/aggregated/transaction/country/india/2022/2.json", '{"data":1,"data":2}'),
    ("data/aggregated/user/country/india/2021/1.json", '{"data":{"usersByDevice":null,"totalUsers":9}}'),
    ("data/map/transaction/hover/country/india/2021/1.json",
     '{"data":{"hoverDataList":[{"name":"a","metric":[{"count":1},{"count":2}]},{"name":"b","metric":[]}]}}'),
    ("data/map/user/hover/country/india/2021/1.json", '{"data":{"hoverData":{"a":{"registeredUsers":4}}}}'),
    ("data/top/transaction/country/india/2021/1.json",
     '{"data":{"states":[{"entityName":"s"}],"pincodes":[{"entityName":"007001"}]}}'),
]


@pytest.fixture(scope="module")
def edge(spark):
    import datetime as dt
    t = dt.datetime(2022, 1, 1)
    return spark.createDataFrame([(p, t, c) for p, c in EDGE], DELIVERY_SCHEMA)


def test_edge_extraction(spark):
    import datetime as dt
    docs = [("d1", '{"amount":99,"d":[{"amount":1.5},{"x":{"AMT":"2"}}]}'),
            ("d2", '{"d":{"amount":"n/a"}}'),
            ("d3", '{"d":[{"name":" a ","amount":0,"value":7},{"name":null,"amount":1}]}'),
            ("d4", '{"d":[{"brand":"a","count":2,"x":{"brand":"b","count":5}},{"brand":"a","percentage":1}]}'),
            ("d5", '{"z":{"count":7},"a":{"registeredUsers":9}}')]
    files = spark.createDataFrame(docs, "path string, content string")
    totals = {r.path: (r.amount, r["count"]) for r in json_deep_totals(files).collect()}
    assert totals["d1"] == (3.5, None) and totals["d2"] == (0.0, None)
    named = [tuple(r) for r in json_named_amounts(files.where("path = 'd3'")).collect()]
    assert named == [("d3", "a", 7.0)]
    brands = [tuple(r) for r in json_brand_counts(files.where("path = 'd4'")).collect()]
    assert brands == [("a", 2.0)]
    first = {r.path: r.registered for r in json_first_registered(files).collect()}
    assert first["d5"] == 7.0 and first["d3"] == 0.0


def test_deep_files_and_brackets_in_names(spark):
    """Nesting adds no steps to the plan; brackets in names, however many, are text."""
    deep = '{"a":' * 60 + '{"amount":2}' + "}" * 60
    docs = [("flat", '{"d":{"amount":1}}'), ("deep", deep), ("name", '{"d":{"%s":{"amount":3}}}' % ("[{" * 1000)), ("escapes", r'{"d":{"\\\"[":[{"amount":4}]}}')]
    files = spark.createDataFrame(docs, "path string, content string")
    steps = {len(json_deep_totals(files.where(F.col("path") == p))._jdf.queryExecution().optimizedPlan().toString().split("\n")) for p, _ in docs}
    assert len(steps) == 1
    assert {r.path: r.amount for r in json_deep_totals(files).collect()} == {"flat": 1.0, "deep": 2.0, "name": 3.0, "escapes": 4.0}
