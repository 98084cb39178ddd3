"""Hand-computed cases for nulls, zero divisors, gaps, ties and namesakes."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from quarterlake.operators.filters import Slice
from quarterlake.plans import documents, geography, growth, insurance, reshape, transactions, users
from quarterlake.schemas import FACT_SCHEMAS


def txn(spark, rows):
    """rows: (state, year, quarter, type, count, amount)."""
    return spark.createDataFrame([("India", *r) for r in rows], FACT_SCHEMAS["aggregated_transaction"])


def test_three_averages(spark):
    t = txn(spark, [("a", 2020, 1, "x", 1, 100.0), ("a", 2020, 1, "x", 4, 100.0), ("a", 2020, 1, "x", 0, 40.0)])
    assert transactions.summary_metrics(t).first().avg_transaction_value == 80.0
    assert transactions.type_avg_value(t).first().avg_value == 62.5
    assert transactions.state_type_avg_value(t).first().avg_value == 48.0


def test_national_rows_and_filters(spark):
    t = txn(spark, [("a", 2020, 1, "x", 1, 10.0), ("b", 2020, 1, "x", 1, 20.0), ("All", 2020, 1, "x", 2, 30.0)])
    r = transactions.summary_metrics(t).first()
    assert (r.total_amount, r.total_states) == (60.0, 3)
    r = transactions.summary_metrics(t, Slice(include_national=False)).first()
    assert (r.total_amount, r.total_states) == (30.0, 2)
    empty = transactions.summary_metrics(t, Slice(year=1999)).first()
    assert tuple(empty) == (None, None, 0, None)
    assert transactions.top_states(t, Slice(states=("All",))).count() == 1


def test_exact_type_match(spark):
    t = txn(spark, [("a", 2020, 1, " Merchant payments", 1, 5.0), ("a", 2020, 1, None, 1, 5.0)])
    assert transactions.top_states(t, Slice(transaction_type="Merchant payments")).count() == 0
    assert transactions.type_breakdown(t).count() == 2


def test_engagement_rounding(spark):
    usage = spark.createDataFrame([("India", "a", 2020, 1, "b", 200, 201), ("India", "a", 2020, 1, "z", 0, 5)],
                                  FACT_SCHEMAS["device_usage"])
    got = {r.brand_name: r.engagement_ratio for r in users.device_engagement(usage).collect()}
    assert str(got["b"]) == "1.01" and got["z"] is None


def test_merchant_share_without_either(spark):
    t = txn(spark, [("a", 2020, 1, "Others", 1, 5.0)])
    r = transactions.merchant_p2p_share(t).first()
    assert (r.merchant_share, r.p2p_share) == (0.0, 1.0)


def test_volatility(spark):
    t = txn(spark, [("a", 2020, 1, "x", 1, 10.0), ("a", 2020, 2, "x", 1, 20.0), ("a", 2020, 3, "x", 1, 30.0),
                    ("b", 2020, 1, "x", 1, 10.0)])
    got = {r.state: r.cv for r in transactions.state_volatility(t).collect()}
    assert got["a"] == pytest.approx(0.5) and got["b"] is None


def test_district_namesakes(spark):
    d = spark.createDataFrame([("India", "a", 2020, 1, "x", 1, 1.0), ("India", "b", 2020, 1, "x", 1, 2.0)],
                              FACT_SCHEMAS["map_transaction"])
    assert [tuple(r) for r in geography.top_districts(d).collect()] == [("x", 3.0, 2)]
    assert geography.top_state_districts(d).count() == 2


def test_penetration(spark):
    t = txn(spark, [("a", 2020, 1, "x", 1, 100.0), ("b", 2020, 1, "x", 1, 50.0)])
    i = spark.createDataFrame([("India", "a", 2020, 1, "Insurance", 1, 5.0), ("India", "c", 2020, 1, "Insurance", 1, 1.0)],
                              FACT_SCHEMAS["aggregated_insurance"])
    got = {r.state: r.penetration for r in insurance.insurance_penetration(t, i).collect()}
    assert got == {"a": 0.05, "b": 0.0}
    assert insurance.insurance_penetration(t, i.limit(0)).count() == 0


def test_growth_against_previous_present_year(spark):
    t = txn(spark, [("a", 2018, 1, "x", 1, 100.0), ("a", 2020, 1, "x", 1, 150.0), ("a", 2021, 1, "x", 1, 0.0),
                    ("a", 2022, 1, "x", 1, 5.0)])
    got = [r.amount_growth for r in growth.yoy_growth(t).collect()]
    assert got[0] is None and got[1] == pytest.approx(50.0) and got[2] == pytest.approx(-100.0) and got[3] is None


def test_top_bottom(spark):
    t = txn(spark, [(s, 2020, 1, "x", 1, float(i)) for i, s in enumerate("abcdefg")])
    cats = [r.category for r in transactions.top_bottom_states(t).collect()]
    assert cats.count("Top 5") == 5 and cats.count("Bottom 5") == 2


def test_seasonality(spark):
    t = txn(spark, [("a", 2020, 1, "x", 1, 10.0), ("a", 2020, 3, "x", 1, 30.0)])
    assert sorted(r.seasonality_idx for r in growth.seasonality_index(t).collect()) == [0.5, 1.5]
    r = reshape.seasonality_matrix(t).first()
    assert (r.q1, r.q2, r.q3, r.q4) == (0.5, 0.0, 1.5, 0.0)


def test_cagr_one_step(spark):
    t = txn(spark, [("a", 2018, 1, "x", 1, 100.0), ("a", 2022, 1, "x", 1, 400.0)])
    r = growth.state_cagr_share(t).first()
    assert r.cagr_pct == pytest.approx(300.0) and r.latest_share_pct == pytest.approx(100.0)


def test_moving_average_fills_gaps(spark):
    # Made-up national transaction files with one amount each.
    def doc(a):
        return '{"data":{"transactionData":[{"name":"x","paymentInstruments":[{"count":1,"amount":%s}]}]}}' % a
    base = "data/aggregated/transaction/country/india/"
    files = [(base + "2020/1.json", doc(40)), (base + "2020/3.json", doc(20)), (base + "2020/4.json", doc(60)),
             (base + "2021/1.json", doc(80))]
    log = spark.createDataFrame([(p, dt.datetime(2022, 1, 1), c) for p, c in files],
                                "path string, modified_at timestamp, content string")
    rows = documents.quarterly_moving_average(log).collect()
    assert [r.amount for r in rows] == [40.0, 0.0, 20.0, 60.0, 80.0]
    assert [r.amount_ma4 for r in rows] == [40.0, 20.0, 20.0, 30.0, 40.0]
    assert rows[0].period == dt.date(2020, 3, 31)


def test_national_rows_stay_out_of_every_metric(spark):
    """With include_national=False a national row changes no result that takes a filter."""
    rows = [("a", 2020, 1, "x", 1, 10.0), ("b", 2021, 1, "x", 2, 30.0)]
    national = ("All", 2021, 1, "x", 50, 4000.0)
    flt = Slice(include_national=False)
    for metric in (transactions.state_totals, transactions.quarterly_trends, transactions.type_breakdown,
                   transactions.type_avg_value, transactions.quarter_pattern, transactions.type_quarter_trend,
                   transactions.state_quarter_trends, transactions.state_type_avg_value, growth.yoy_growth):
        assert sorted(map(tuple, metric(txn(spark, [*rows, national]), flt).collect())) \
            == sorted(map(tuple, metric(txn(spark, rows), flt).collect())), metric.__name__


def test_top_and_bottom_states(spark):
    """Seven states and a national row: both ends are labelled, a state in both counts as top."""
    rows = [(s, 2020, 1, "x", 1, float(k)) for k, s in enumerate("abcdefg")] + [("All", 2020, 1, "x", 1, 99.0)]
    got = [(r.state, r.category) for r in transactions.top_bottom_states(txn(spark, rows)).collect()]
    assert got == [(s, "Top 5") for s in "gfedc"] + [("b", "Bottom 5"), ("a", "Bottom 5")]


def test_district_concentration(spark):
    """Repeated rows add up, districts without an amount are counted, a state without any has no share."""
    rows = [("a", "x", 6.0), ("a", "x", 2.0), ("a", "y", 1.0), ("a", "z", 1.0), ("a", None, None), ("b", "x", None)]
    table = spark.createDataFrame([("India", s, 2020, 1, d, 1, v) for s, d, v in rows], FACT_SCHEMAS["map_transaction"])
    got = {r.state: tuple(r)[3:] for r in geography.district_concentration(table, k=2).collect()}
    assert got == {"a": (4, 10.0, 9.0, 0.9), "b": (1, None, None, None)}


def test_exact_quartiles(spark):
    """Many states, ties and a type without any value; the approximate form stays close."""
    rng = random.Random(4)
    values = {t: [round(rng.lognormvariate(3, 1), d) for _ in range(n)] for t, n, d in (("x", 3000, 3), ("y", 2501, 0), (None, 2, 2))}
    rows = [(f"s{i}", 2020, 1, t, 1, v) for t, vs in values.items() for i, v in enumerate(vs)] + [("a", 2020, 1, "none", 1, None)]
    table = txn(spark, rows)
    got = {r.transaction_type: tuple(r)[1:] for r in transactions.type_value_distribution(table).collect()}
    assert got.pop("none") == (0, None, None, None, None, None)
    for t, vs in values.items():
        assert got[t] == pytest.approx((len(vs), min(vs), *np.quantile(vs, [.25, .5, .75]), max(vs)))
    for r in transactions.approx_type_value_distribution(table).where("states > 2000").collect():
        assert tuple(r)[1:] == pytest.approx(got[r.transaction_type], rel=0.01)
