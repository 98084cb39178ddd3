"""Anomalies, forecasts, segments, repairs, restatements and raw-file series on hand-made tables."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json

import pytest

from quarterlake import queries
from quarterlake.plans.anomalies import transaction_anomalies
from quarterlake.plans.documents import document_type_series
from quarterlake.plans.forecast import state_forecast
from quarterlake.plans.geography import expansion_targets
from quarterlake.plans.repair import repair_fact_tables
from quarterlake.plans.restatements import restatement_impact
from quarterlake.plans.segments import district_segments
from quarterlake.schemas import DELIVERY_SCHEMA, FACT_SCHEMAS


def facts(spark, table, rows):
    return spark.createDataFrame([("India", *r) for r in rows], FACT_SCHEMAS[table])


def test_anomalies(spark):
    """Values 10, 11, 9, 10, 40: usual 10, spread 1 (of 0, 1, 1, 0, 30), so only the last scores, 30."""
    values = [10.0, 11.0, 9.0, 10.0, 40.0]
    rows = [("a", 2020 + i // 4, i % 4 + 1, "x", 1, v) for i, v in enumerate(values)]
    rows += [("a", 2020 + i // 4, i % 4 + 1, "steady", 1, 5.0 if i < 4 else 500.0) for i in range(5)]  # spread 0
    rows += [rows[4], ("a", 0, 1, "x", 1, 900.0), ("a", 2022, 0, "x", 1, 900.0), ("a", 2022, 1, None, 1, 900.0),
             ("a", 2021, 2, "x", 0, 900.0), ("b", 2021, 2, "x", None, 900.0)]
    got = [tuple(r) for r in transaction_anomalies(facts(spark, "map_transaction", rows)).collect()]
    assert got == [("a", "x", 2021, 1, "value", 40.0, 10.0, 30.0)]
    assert transaction_anomalies(facts(spark, "map_transaction", rows), threshold=30.0).count() == 0


def test_anomalous_share(spark):
    """x usually has 4 to 6 tenths of the state's transactions, once 99 in 100."""
    rows = [("a", 2020, q, d, n, None) for q, (x, y) in enumerate([(5, 5), (4, 6), (6, 4), (99, 1)], 1) for d, n in (("x", x), ("y", y))]
    got = {(r.district, r.signal, r.quarter): r.score for r in transaction_anomalies(facts(spark, "map_transaction", rows), 4.0).collect()}
    assert got == {("x", "share", 4): pytest.approx(4.4), ("y", "share", 4): pytest.approx(4.4)}


def quarters(first, n):
    return [(first + i // 4, i % 4 + 1) for i in range(n)]


def test_forecast(spark):
    rows = [("line", y, q, "x", 1, 100.0 + 10 * i) for i, (y, q) in enumerate(quarters(2018, 16))]
    rows += [("falls", y, q, "x", 1, max(0.0, 80.0 - 10 * i)) for i, (y, q) in enumerate(quarters(2018, 16))]
    rows += [("late", 2021, 4, "x", 1, 7.0), ("early", 2018, 1, "x", 1, 3.0), ("unknown", 2019, 1, "x", 1, None), ("line", 0, 1, "x", 1, 9e9)]
    got = {}
    for r in state_forecast(facts(spark, "aggregated_transaction", rows)).collect():
        got.setdefault(r.state, {})[r.period] = (r.actual, r.forecast)
    assert all(len(v) == 8 and min(v) == dt.date(2021, 1, 1) and max(v) == dt.date(2022, 10, 1) for v in got.values())
    for i, period in enumerate(sorted(got["line"])):
        actual, forecast = got["line"][period]
        assert forecast == pytest.approx(220 + 10 * i) and actual == (220 + 10 * i if i < 4 else None)
    assert min(f for _, f in got["falls"].values()) == 0
    assert [got["late"][p][1] for p in sorted(got["late"])] == [None] * 4 + [7.0] * 4
    assert {f for _, f in got["early"].values()} == {3.0} and {f for _, f in got["unknown"].values()} == {None}


def test_forecast_beats_last_year(spark, sf001):
    """Over the last four known quarters, the median error is below that of last year's amount."""
    rows = queries.state_quarter_trends(spark, sf001).where("year > 0 and quarter between 1 and 4").collect()
    known = {(r.state, dt.date(r.year, r.quarter * 3 - 2, 1)): r.total_amount for r in rows}
    errors = []
    for r in queries.state_forecast(spark, sf001).collect():
        before = known.get((r.state, r.period.replace(year=r.period.year - 1)))
        if r.actual and before is not None:
            errors.append((abs(r.forecast - r.actual) / r.actual, abs(before - r.actual) / r.actual))
    ours, naive = (sorted(e)[len(errors) // 2] for e in zip(*errors))
    assert len(errors) > 30 and ours < naive


def test_segments(spark):
    """Four clear groups, one of them a single district; districts without users or in one table only give no row."""
    figures = {f"d{i}": (10 + i % 4 * 100 if i else 5000, 3) for i in range(1, 30)} | {"far": (90000, 3)}
    txn = [("a", 2020, 1, d, n, 2.0 * n) for d, (n, _) in figures.items()]
    users = [("a", 2020, 1, d, 10, opens) for d, (_, opens) in figures.items()]
    txn += [("a", 2020, 1, "no users", 5, 1.0), ("a", 2020, 1, "alone", 5, 1.0), ("All", 2020, 1, "a", 5, 1.0), ("a", 2020, 1, None, 5, 1.0)]
    users += [("a", 2020, 1, "no users", 0, 4), ("All", 2020, 1, "a", 5, 1), ("a", 2020, 1, None, 5, 1)]
    got = {r.district: r for r in district_segments(facts(spark, "map_transaction", txn), facts(spark, "map_user", users)).collect()}
    assert set(got) == set(figures) and {r.segment for r in got.values()} == {1, 2, 3, 4}
    assert (got["far"].transactions_per_user, got["far"].amount_per_transaction, got["far"].opens_per_user) == (9000.0, 2.0, 0.3)
    means = {s: [r.transactions_per_user for r in got.values() if r.segment == s] for s in range(1, 5)}
    means = {s: sum(v) / len(v) for s, v in means.items()}
    assert all(min(means, key=lambda s: abs(means[s] - r.transactions_per_user)) == r.segment for r in got.values())


@pytest.mark.parametrize("counts", [[], [7], [7, 7, 7], [7, 7, 9]])
def test_fewer_districts_than_segments(spark, counts):
    txn = facts(spark, "map_transaction", [("a", 2020, 1, f"d{i}", n, 1.0 * n) for i, n in enumerate(counts)])
    users = facts(spark, "map_user", [("a", 2020, 1, f"d{i}", 1, 1) for i in range(len(counts))])
    segments = [r.segment for r in district_segments(txn, users).orderBy("district").collect()]
    assert len(segments) == len(counts) and len(set(segments)) == len(set(counts)) and set(segments) <= {1, 2, 3, 4}


def test_repair(spark, tmp_path, odd):
    row, other = ("a", 2020, 1, "x", 1, 1.0), ("a", 2020, 1, "x", None, 1.0)
    rows = [row, row, row, other, other, ("a", 2020, 1, "X", 1, 1.0), ("a", 0, 1, "x", 1, 1.0), ("a", 0, 1, "x", 1, 1.0), ("a", 2020, 5, None, 1, 1.0)]
    facts(spark, "map_transaction", rows).write.parquet(f"{tmp_path}/in/map_transaction.parquet")
    report = repair_fact_tables(spark, f"{tmp_path}/in", ["map_transaction"], f"{tmp_path}/out")
    assert [tuple(r) for r in report.collect()] == [("map_transaction", 9, 3, 3, 3, 1)]
    again = repair_fact_tables(spark, f"{tmp_path}/out/clean", ["map_transaction"], f"{tmp_path}/again")
    assert [tuple(r) for r in again.collect()] == [("map_transaction", 3, 0, 0, 3, 1)]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/map_transaction.parquet").count() == 3
    for r in queries.repair_fact_tables(spark, odd).collect():
        assert r.input_rows == r.quarantined_rows + r.repeated_rows + r.clean_rows > r.clean_rows > 0


def test_expansion_targets(spark):
    users = facts(spark, "top_user", [("a", 2020, 1, n, "districts", u) for n, u in
                                      [("x", 1), ("x", 5), ("x", None), ("y", 2), ("Y", None), ("Unknown", 9), (None, 9)]]
                  + [("a", 2020, 2, "x", "districts", 1), ("a", 2020, 1, "x", "pincodes", 1)])
    listed = facts(spark, "top_transaction", [("a", 2020, 1, "y", "districts", 1, 1.0), ("a", 2020, 1, None, "districts", 1, 1.0)] * 2)
    got = {(r.entity_name, r.registered_users) for r in expansion_targets(users, listed).collect()}
    assert got == {("x", 5), ("Y", None)}


def log(spark, files):
    """Deliveries of made-up files: (path below the dataset, day, content)."""
    rows = [(f"data/{path}", dt.datetime(2021, 1, day), c if isinstance(c, str) else json.dumps(c)) for path, day, c in files]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def transactions(**amounts):
    return {"data": {"transactionData": [{"name": n.replace("_", " "), "paymentInstruments": [{"count": 2, "amount": a}]} for n, a in amounts.items()]}}


def test_restatements(spark):
    base = "aggregated/transaction/country/india"
    users = "map/user/hover/country/india/state/a/2020/1.json"
    deliveries = log(spark, [
        (f"{base}/2020/1.json", 1, transactions(x=5)), (f"{base}/2020/1.json", 2, "broken"), (f"{base}/2020/1.json", 3, transactions(x=5, y=2.5)),
        (f"{base}/2020/2.json", 1, transactions(x=5)), (f"{base}/2020/2.json", 1, transactions(x=5)),  # a copy is no restatement
        (f"{base}/2020/3.json", 1, transactions(x=5)), (f"{base}/2020/3.json", 2, "{"),
        (users, 1, {"data": {"hoverData": {"d": {"registeredUsers": 3}, "e": {"registeredUsers": None, "appOpens": 4}}}}),
        (users, 2, {"data": {"hoverData": {"d": {"registeredUsers": 3, "appOpens": 4}}}}), (f"{base}/notes.txt", 1, "a"), (f"{base}/notes.txt", 2, "b")])
    got = {(r.path[-6], r.measure): (r.first_total, r.latest_total, r.change) for r in restatement_impact(deliveries).where("state = 'All'").collect()}
    assert got == {("1", "count"): (2, 4, 2), ("1", "amount"): (5, 7.5, 2.5), ("3", "count"): (2, 0, -2), ("3", "amount"): (5, 0, -5)}
    got = {r.measure: tuple(r) for r in restatement_impact(deliveries).where("state = 'a'").collect()}
    assert got["registered_users"] == ("map/user/hover", f"data/{users}", "a", 2020, 1, dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2),
                                       "registered_users", 3.0, 3.0, 0.0)
    assert got["app_opens"][8:] == (4.0, 4.0, 0.0)


def test_type_series(spark, tmp_path):
    """The second file has no transaction list, so its named amounts are searched for; types may differ in case only."""
    base = "aggregated/transaction/country/india"
    deliveries = log(spark, [
        (f"{base}/2020/1.json", 1, transactions(x=30, X=10)), (f"{base}/2020/2.json", 1, {"data": {"other": [{"name": " x ", "amt": 4}, {"name": "z,\"1\"", "amount": 0}]}}),
        (f"{base}/2020/3.json", 1, {"data": {}}), (f"{base}/latest/4.json", 1, transactions(w=1)), (f"{base}/state/a/2020/1.json", 1, transactions(w=1))])
    got = [tuple(r) for r in document_type_series(deliveries, f"{tmp_path}/types").collect()]
    one, two = dt.date(2020, 1, 1), dt.date(2020, 4, 1)
    assert got == [(one, "X", 10.0, 0.25), (one, "x", 30.0, 0.75), (one, "z,\"1\"", 0.0, 0.0), (two, "X", 0.0, 0.0), (two, "x", 4.0, 1.0), (two, "z,\"1\"", 0.0, 0.0)]
    (file,) = glob.glob(f"{tmp_path}/types/*.csv")
    with open(file, newline="") as lines:
        assert list(csv.reader(lines)) == [["period", "X", "x", "z,\"1\""], ["2020-01-01", "10.0", "30.0", "0.0"], ["2020-04-01", "0.0", "4.0", "0.0"]]
    assert document_type_series(deliveries.limit(0), f"{tmp_path}/none").count() == 0
