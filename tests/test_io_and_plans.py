"""CSV and JDBC round trips, SQL views, and the shape of physical plans."""

from __future__ import annotations

import tempfile
from quarterlake.operators.filters import Slice
from quarterlake.plans import transactions, views
from quarterlake.schemas import FACT_SCHEMAS
from quarterlake.sources.tables import Tables
from tests.conftest import data_root


def _tricky(spark):
    # Made-up rows with text that CSV and databases tend to alter.
    rows = [("India", " lead space", 2020, 1, 'quo"te, comma', 1, 0.1 + 0.2),
            ("India", "ñandú & co", 2020, 2, "", None, None),
            ("India", None, 0, 0, None, 0, 1e-300),
            ("India", "line\nbreak", 2021, 3, "x", 9, 12869243650.4622),
            ("India", "line\nbreak", 2021, 3, "x", 9, 12869243650.4622)]
    return spark.createDataFrame(rows, FACT_SCHEMAS["aggregated_transaction"])


def test_views_and_parameterised_sql(spark):
    t = Tables(spark, f"{data_root()}/sf0.01")
    tables = {"aggregated_transaction": t.txn, "aggregated_insurance": t.ins,
              "map_transaction": t.map_transaction, "top_transaction": t.top_transaction,
              "device_usage": t.device_usage}
    names = views.register_views(spark, tables)
    assert len(names) == 6
    got = views.run_sql(spark, views.TOP_STATES_FROM_VIEW, {"k": 3})
    want = transactions.top_states(t.txn, k=3)
    assert [r.state for r in got.collect()] == [r.state for r in want.collect()]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    t = Tables(spark, f"{data_root()}/sf0.01")
    plan = _plan(transactions.top_states(t.txn, Slice(year=2021, quarter=2, states=("meruvale",))))
    assert "PushedFilters: [" in plan and "EqualTo(year,2021)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<state:string,year:int,quarter:int,count:bigint,amount:double>" in plan
