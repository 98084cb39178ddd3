"""Each fact-table metric against its reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from quarterlake import queries as q
from quarterlake.plans import anomalies, geography, growth, insurance, reshape, transactions, users
from quarterlake.sources import deliveries
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "slice_filter": (q.slice_filter, transactions.SLICE_FILTER_SQL),
    "distinct_states": (q.distinct_states, transactions.DISTINCT_STATES_SQL),
    "period_columns": (q.period_columns, transactions.PERIOD_COLUMNS_SQL),
    "summary_metrics": (q.summary_metrics, transactions.SUMMARY_METRICS_SQL),
    "state_totals": (q.state_totals, transactions.STATE_TOTALS_SQL),
    "quarterly_trends": (q.quarterly_trends, transactions.QUARTERLY_TRENDS_SQL),
    "type_breakdown": (q.type_breakdown, transactions.TYPE_BREAKDOWN_SQL),
    "type_avg_value": (q.type_avg_value, transactions.TYPE_AVG_VALUE_SQL),
    "quarter_pattern": (q.quarter_pattern, transactions.QUARTER_PATTERN_SQL),
    "type_quarter_trend": (q.type_quarter_trend, transactions.TYPE_QUARTER_TREND_SQL),
    "state_quarter_trends": (q.state_quarter_trends, transactions.STATE_QUARTER_TRENDS_SQL),
    "merchant_p2p_share": (q.merchant_p2p_share, transactions.MERCHANT_P2P_SHARE_SQL),
    "merchant_p2p_long": (q.merchant_p2p_long, transactions.MERCHANT_P2P_LONG_SQL),
    "state_volatility": (q.state_volatility, transactions.STATE_VOLATILITY_SQL),
    "state_type_avg_value": (q.state_type_avg_value, transactions.STATE_TYPE_AVG_VALUE_SQL),
    "type_value_distribution": (q.type_value_distribution, transactions.TYPE_VALUE_DISTRIBUTION_SQL),
    "top_states": (q.top_states, transactions.TOP_STATES_SQL),
    "transaction_mix": (q.transaction_mix, transactions.TRANSACTION_MIX_SQL),
    "state_rankings": (q.state_rankings, transactions.STATE_RANKINGS_SQL),
    "national_reconciliation": (q.national_reconciliation, transactions.NATIONAL_RECONCILIATION_SQL),
    "district_totals": (q.district_totals, geography.DISTRICT_TOTALS_SQL),
    "top_districts": (q.top_districts, geography.TOP_DISTRICTS_SQL),
    "top_state_districts": (q.top_state_districts, geography.TOP_STATE_DISTRICTS_SQL),
    "top_pincodes": (q.top_pincodes, geography.TOP_PINCODES_SQL),
    "insurance_state_totals": (q.insurance_state_totals, insurance.INSURANCE_STATE_TOTALS_SQL),
    "insurance_trends": (q.insurance_trends, insurance.INSURANCE_TRENDS_SQL),
    "insurance_state_quarter": (q.insurance_state_quarter, insurance.INSURANCE_STATE_QUARTER_SQL),
    "top_insurance_states": (q.top_insurance_states, insurance.TOP_INSURANCE_STATES_SQL),
    "insurance_yoy": (q.insurance_yoy, insurance.INSURANCE_YOY_SQL),
    "insurance_penetration": (q.insurance_penetration, insurance.INSURANCE_PENETRATION_SQL),
    "top_states_vs_insurance": (q.top_states_vs_insurance, insurance.TOP_STATES_VS_INSURANCE_SQL),
    "top_devices": (q.top_devices, users.TOP_DEVICES_SQL),
    "device_share": (q.device_share, users.DEVICE_SHARE_SQL),
    "registration_trend": (q.registration_trend, users.REGISTRATION_TREND_SQL),
    "state_registration_trend": (q.state_registration_trend, users.STATE_REGISTRATION_TREND_SQL),
    "top_registered_states": (q.top_registered_states, users.TOP_REGISTERED_STATES_SQL),
    "user_engagement": (q.user_engagement, users.USER_ENGAGEMENT_SQL),
    "device_engagement": (q.device_engagement, users.DEVICE_ENGAGEMENT_SQL),
    "yoy_growth": (q.yoy_growth, growth.YOY_GROWTH_SQL),
    "seasonality_index": (q.seasonality_index, growth.SEASONALITY_INDEX_SQL),
    "state_cagr_share": (q.state_cagr_share, growth.STATE_CAGR_SHARE_SQL),
    "period_type_pivot": (q.period_type_pivot, reshape.PERIOD_TYPE_PIVOT_SQL),
    "year_type_pivot": (q.year_type_pivot, reshape.YEAR_TYPE_PIVOT_SQL),
    "state_year_pivot": (q.state_year_pivot, reshape.STATE_YEAR_PIVOT_SQL),
    "mix_share_matrix": (q.mix_share_matrix, reshape.MIX_SHARE_MATRIX_SQL),
    "seasonality_matrix": (q.seasonality_matrix, reshape.SEASONALITY_MATRIX_SQL),
    "type_share_series": (q.type_share_series, reshape.TYPE_SHARE_SERIES_SQL),
    "transaction_anomalies": (q.transaction_anomalies, anomalies.TRANSACTION_ANOMALIES_SQL),
    "expansion_targets": (q.expansion_targets, geography.EXPANSION_TARGETS_SQL),
    "latest_file_versions": (q.latest_file_versions, deliveries.LATEST_FILE_VERSIONS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder_name):
    from tests.conftest import data_root
    folder = f"{data_root()}/{folder_name}"
    fn, sql = CASES[name]
    got = fn(spark, folder).toPandas()
    want = duck_for(folder).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, name)
