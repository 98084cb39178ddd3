"""Analyses of raw files on a few made-up files, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quarterlake.plans import documents
from quarterlake.schemas import DELIVERY_SCHEMA


def figures(**amounts):
    """A made-up transaction file with an amount for each type."""
    return {"data": {"transactionData": [{"name": n, "paymentInstruments": [], "amount": a, "count": 1} for n, a in amounts.items()]}}


@pytest.fixture(scope="module")
def log(spark):
    txn, ins, user = (f"data/aggregated/{d}/country/india" for d in ("transaction", "insurance", "user"))
    files = {
        f"{txn}/2020/1.json": figures(x=200), f"{txn}/2020/2.json": figures(x=50), f"{txn}/2020/9.json": figures(x=7),
        f"{txn}/state/a/2020/1.json": figures(**{"Others": 10, "Merchant payments": 30}), f"{txn}/state/a/2020/2.json": figures(Others=5, y=100),
        f"{txn}/state/b/2020/1.json": figures(Others=60), f"{txn}/state/c/2020/1.json": {"data": {"note": "nothing"}},
        f"{ins}/2020/1.json": figures(i=5), f"{ins}/2020/3.json": figures(i=9),
        f"{ins}/state/a/2020/1.json": figures(i=29), f"{ins}/state/d/2020/1.json": figures(i=4),
        f"{user}/state/a/2020/1.json": {"data": {"aggregated": {"registeredUsers": 8}}}, f"{user}/state/b/2020/1.json": {"data": {"count": 9}},
        f"{user}/state/b/2020/2.json": {"data": {"registeredUsers": 99}}, f"{user}/2020/1.json": {"data": {"registeredUsers": 500}},
    }
    return spark.createDataFrame([(p, dt.datetime(2021, 1, 1), json.dumps(c)) for p, c in files.items()], DELIVERY_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_state_totals(log):
    assert rows(documents.state_type_totals(log, "a")) == [("y", 100.0), ("Merchant payments", 30.0), ("Others", 15.0)]
    assert rows(documents.state_document_totals(log)) == [("a", 145.0), ("b", 60.0), ("c", 0.0)]


def test_quarter_registrations(log):
    assert rows(documents.quarter_registrations(log, 2020, 1)) == [("b", 9.0), ("a", 8.0)]


def test_insurance_share(log):
    one, two, three = (dt.date(2020, m, 1) for m in (1, 4, 7))
    assert rows(documents.insurance_share_series(log)) == [(one, 5.0, 200.0, 0.025), (two, 0.0, 50.0, 0.0), (three, 9.0, 0.0, 0.0)]


def test_penetration(log):
    assert rows(documents.state_penetration_outer(log)) == [("a", 29.0, 145.0, 0.2), ("b", 0.0, 60.0, 0.0), ("c", 0.0, 0.0, 0.0), ("d", 4.0, 0.0, 0.0)]
    assert rows(documents.state_penetration_outer(log.where("path not like '%insurance%state%'"))) == []


def test_type_matrix(log):
    """Of the two largest states; types outside the five known ones have no column."""
    got = [r.asDict() for r in documents.top_states_type_matrix(log, k=2).collect()]
    assert [(r["state"], r["rank"], r["merchant"], r["others"], r["p2p"]) for r in got] == [("a", 1, 30.0, 15.0, 0.0), ("b", 2, 0.0, 60.0, 0.0)]
