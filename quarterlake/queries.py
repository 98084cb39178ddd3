"""Ready-to-run jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding the tables as ``<name>.parquet``. Jobs that
write (loads, exports, round trips) do so below the session's shared
checkpoint folder (``spark.checkpoint.dir``), in a subfolder derived from
``base_dir`` so that reruns over the same input address the same warehouse.
Filters and parameters take their defaults; the underlying functions in
:mod:`quarterlake.plans` accept them all.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarterlake.operators import extract
from quarterlake.operators.filters import distinct_states as _distinct_states
from quarterlake.operators.filters import slice_filter as _slice_filter
from quarterlake.plans import (anomalies, coverage, documents, forecast, geography, growth, insurance, panels,
                               repair, reshape, restatements, segments, transactions, users, views)
from quarterlake.schemas import FACT_SCHEMAS
from quarterlake.session import checkpoint_root
from quarterlake.sources.deliveries import file_tree
from quarterlake.sources.deliveries import latest_file_versions as _latest_file_versions
from quarterlake.sources.deliveries import scan_json_tree as _scan_json_tree
from quarterlake.sources.tables import Tables

DEFAULT_CUTOFF = "2022-07-01 00:00:00"
DEFAULT_STATE_TYPES_STATE = "meruvale"


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).json_files


def work_dir(spark: SparkSession, base_dir: str, job: str, fresh: bool = False) -> str:
    """Folder for a job's output below the shared checkpoint folder."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    path = f"{checkpoint_root(spark)}/quarterlake/{job}/{digest}"
    return f"{path}/run-{uuid.uuid4().hex[:12]}" if fresh else path


# --- fact-table metrics -------------------------------------------------------
def slice_filter(spark, base_dir): return _slice_filter(_t(spark, base_dir).txn)
def distinct_states(spark, base_dir): return _distinct_states(_t(spark, base_dir).txn)
def period_columns(spark, base_dir): return transactions.period_columns(_t(spark, base_dir).txn)
def summary_metrics(spark, base_dir): return transactions.summary_metrics(_t(spark, base_dir).txn)
def state_totals(spark, base_dir): return transactions.state_totals(_t(spark, base_dir).txn)
def quarterly_trends(spark, base_dir): return transactions.quarterly_trends(_t(spark, base_dir).txn)
def type_breakdown(spark, base_dir): return transactions.type_breakdown(_t(spark, base_dir).txn)
def type_avg_value(spark, base_dir): return transactions.type_avg_value(_t(spark, base_dir).txn)
def quarter_pattern(spark, base_dir): return transactions.quarter_pattern(_t(spark, base_dir).txn)
def type_quarter_trend(spark, base_dir): return transactions.type_quarter_trend(_t(spark, base_dir).txn)
def state_quarter_trends(spark, base_dir): return transactions.state_quarter_trends(_t(spark, base_dir).txn)
def merchant_p2p_share(spark, base_dir): return transactions.merchant_p2p_share(_t(spark, base_dir).txn)
def merchant_p2p_long(spark, base_dir): return transactions.merchant_p2p_long(_t(spark, base_dir).txn)
def state_volatility(spark, base_dir): return transactions.state_volatility(_t(spark, base_dir).txn)
def state_type_avg_value(spark, base_dir): return transactions.state_type_avg_value(_t(spark, base_dir).txn)
def type_value_distribution(spark, base_dir): return transactions.type_value_distribution(_t(spark, base_dir).txn)
def approx_type_value_distribution(spark, base_dir):
    return transactions.approx_type_value_distribution(_t(spark, base_dir).txn)
def top_states(spark, base_dir): return transactions.top_states(_t(spark, base_dir).txn)
def transaction_mix(spark, base_dir): return transactions.transaction_mix(_t(spark, base_dir).txn)
def state_rankings(spark, base_dir): return transactions.state_rankings(_t(spark, base_dir).txn)
def top_bottom_states(spark, base_dir): return transactions.top_bottom_states(_t(spark, base_dir).txn)
def national_reconciliation(spark, base_dir): return transactions.national_reconciliation(_t(spark, base_dir).txn)

def district_totals(spark, base_dir): return geography.district_totals(_t(spark, base_dir).map_transaction)
def top_districts(spark, base_dir): return geography.top_districts(_t(spark, base_dir).map_transaction)
def top_state_districts(spark, base_dir): return geography.top_state_districts(_t(spark, base_dir).map_transaction)
def district_concentration(spark, base_dir): return geography.district_concentration(_t(spark, base_dir).map_transaction)
def top_pincodes(spark, base_dir): return geography.top_pincodes(_t(spark, base_dir).top_transaction)

def insurance_state_totals(spark, base_dir): return insurance.insurance_state_totals(_t(spark, base_dir).ins)
def insurance_trends(spark, base_dir): return insurance.insurance_trends(_t(spark, base_dir).ins)
def insurance_state_quarter(spark, base_dir): return insurance.insurance_state_quarter(_t(spark, base_dir).ins)
def top_insurance_states(spark, base_dir): return insurance.top_insurance_states(_t(spark, base_dir).ins)
def insurance_yoy(spark, base_dir): return insurance.insurance_yoy(_t(spark, base_dir).ins)
def insurance_penetration(spark, base_dir):
    t = _t(spark, base_dir)
    return insurance.insurance_penetration(t.txn, t.ins)
def top_states_vs_insurance(spark, base_dir):
    t = _t(spark, base_dir)
    return insurance.top_states_vs_insurance(t.txn, t.ins)

def top_devices(spark, base_dir): return users.top_devices(_t(spark, base_dir).aggregated_user)
def device_share(spark, base_dir): return users.device_share(_t(spark, base_dir).aggregated_user)
def registration_trend(spark, base_dir): return users.registration_trend(_t(spark, base_dir).map_user)
def state_registration_trend(spark, base_dir): return users.state_registration_trend(_t(spark, base_dir).map_user)
def top_registered_states(spark, base_dir): return users.top_registered_states(_t(spark, base_dir).map_user)
def user_engagement(spark, base_dir): return users.user_engagement(_t(spark, base_dir).map_user)
def device_engagement(spark, base_dir): return users.device_engagement(_t(spark, base_dir).device_usage)

def yoy_growth(spark, base_dir): return growth.yoy_growth(_t(spark, base_dir).txn)
def seasonality_index(spark, base_dir): return growth.seasonality_index(_t(spark, base_dir).txn)
def state_cagr_share(spark, base_dir): return growth.state_cagr_share(_t(spark, base_dir).txn)

def period_type_pivot(spark, base_dir): return reshape.period_type_pivot(_t(spark, base_dir).txn)
def year_type_pivot(spark, base_dir): return reshape.year_type_pivot(_t(spark, base_dir).txn)
def state_year_pivot(spark, base_dir): return reshape.state_year_pivot(_t(spark, base_dir).txn)
def mix_share_matrix(spark, base_dir): return reshape.mix_share_matrix(_t(spark, base_dir).txn)
def seasonality_matrix(spark, base_dir): return reshape.seasonality_matrix(_t(spark, base_dir).txn)
def type_share_series(spark, base_dir): return reshape.type_share_series(_t(spark, base_dir).txn)


def transaction_anomalies(spark, base_dir): return anomalies.transaction_anomalies(_t(spark, base_dir).map_transaction)
def state_forecast(spark, base_dir): return forecast.state_forecast(_t(spark, base_dir).txn)


def district_segments(spark, base_dir):
    t = _t(spark, base_dir)
    return segments.district_segments(t.map_transaction, t.map_user)


def expansion_targets(spark, base_dir):
    t = _t(spark, base_dir)
    return geography.expansion_targets(t.top_user, t.top_transaction)


def repair_fact_tables(spark, base_dir):
    return repair.repair_fact_tables(spark, base_dir, list(FACT_SCHEMAS), work_dir(spark, base_dir, "repair", fresh=True))


def static_report(spark, base_dir):
    t = _t(spark, base_dir)
    return panels.static_report(t.txn, t.aggregated_user, t.ins)


def dashboard_slice_refresh(spark, base_dir):
    t = _t(spark, base_dir)
    return panels.dashboard_slice_refresh(t.txn, t.ins, t.aggregated_user, t.map_transaction, t.map_user)


def sql_views(spark, base_dir):
    t = _t(spark, base_dir)
    tables = {n: getattr(t, n) for n in ("aggregated_transaction", "aggregated_insurance", "map_transaction",
                                         "top_transaction", "device_usage")}
    return views.sql_views(spark, tables)


# --- JSON delivery log ----------------------------------------------------------
def latest_file_versions(spark, base_dir): return _latest_file_versions(_deliveries(spark, base_dir))


def scan_json_tree(spark, base_dir, dataset: str = "aggregated/transaction"):
    return _scan_json_tree(_deliveries(spark, base_dir), dataset)


def json_deep_totals(spark, base_dir):
    return extract.json_deep_totals(_scan_json_tree(_deliveries(spark, base_dir), "aggregated/transaction"))


def json_named_amounts(spark, base_dir):
    return extract.json_named_amounts(_scan_json_tree(_deliveries(spark, base_dir), "aggregated/transaction"))


def json_brand_counts(spark, base_dir): return documents.json_brand_totals(_deliveries(spark, base_dir))


def json_first_registered(spark, base_dir):
    return extract.json_first_registered(_scan_json_tree(_deliveries(spark, base_dir), "aggregated/user"))


def national_series(spark, base_dir): return documents.national_series(_deliveries(spark, base_dir))
def quarterly_moving_average(spark, base_dir): return documents.quarterly_moving_average(_deliveries(spark, base_dir))
def state_document_totals(spark, base_dir): return documents.state_document_totals(_deliveries(spark, base_dir))
def quarter_registrations(spark, base_dir): return documents.quarter_registrations(_deliveries(spark, base_dir))
def insurance_share_series(spark, base_dir): return documents.insurance_share_series(_deliveries(spark, base_dir))
def state_penetration_outer(spark, base_dir): return documents.state_penetration_outer(_deliveries(spark, base_dir))
def top_states_type_matrix(spark, base_dir): return documents.top_states_type_matrix(_deliveries(spark, base_dir))


def state_type_totals(spark, base_dir, state: str = DEFAULT_STATE_TYPES_STATE):
    return documents.state_type_totals(_deliveries(spark, base_dir), state)


def national_series_export(spark, base_dir):
    return documents.national_series_export(spark, _deliveries(spark, base_dir),
                                            work_dir(spark, base_dir, "national_series_export", fresh=True))


def document_type_series(spark, base_dir):
    return documents.document_type_series(_deliveries(spark, base_dir), work_dir(spark, base_dir, "document_type_series", fresh=True))


def notebook_exports(spark, base_dir):
    return documents.notebook_exports(spark, _deliveries(spark, base_dir),
                                      work_dir(spark, base_dir, "notebook_exports", fresh=True))


def restatement_impact(spark, base_dir): return restatements.restatement_impact(_deliveries(spark, base_dir))
def state_coverage(spark, base_dir): return coverage.state_coverage(_deliveries(spark, base_dir))
