"""Multi-panel jobs: the unfiltered static report and the dashboard refresh.

Each panel is an ordinary metric DataFrame; the panels are combined into one
long result ``(panel, row)`` where ``row`` is the panel row as JSON, so one
action computes every panel and the caller can split them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.operators.filters import Slice
from quarterlake.plans import geography, growth, insurance, reshape, transactions, users


def as_panel(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))


def union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    frames = [as_panel(n, d) for n, d in panels.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def static_report(txn: DataFrame, dev: DataFrame, ins: DataFrame) -> DataFrame:
    """The six unfiltered reports: top states, quarterly trend, device shares,
    states versus insurance, year-by-type and state-by-year matrices."""
    return union_panels({
        "top_states": transactions.top_states(txn),
        "quarterly_trends": transactions.quarterly_trends(txn),
        "device_share": users.device_share(dev),
        "top_states_vs_insurance": insurance.top_states_vs_insurance(txn, ins),
        "year_type_pivot": reshape.year_type_pivot(txn),
        "state_year_pivot": reshape.state_year_pivot(txn),
    })


def dashboard_slice_refresh(txn: DataFrame, ins: DataFrame, dev: DataFrame, dtxn: DataFrame,
                            duser: DataFrame, flt: Slice | None = None) -> DataFrame:
    """Every dashboard panel for one filter choice, as one long result.

    Each panel applies only the filters the dashboard honours for it.
    """
    flt = flt or Slice()
    return union_panels({
        "summary_metrics": transactions.summary_metrics(txn, flt),
        "top_states": transactions.top_states(txn, flt),
        "quarterly_trends": transactions.quarterly_trends(txn, flt),
        "type_breakdown": transactions.type_breakdown(txn, flt),
        "top_devices": users.top_devices(dev, flt),
        "top_insurance_states": insurance.top_insurance_states(ins, flt),
        "state_totals": transactions.state_totals(txn, flt),
        "state_rankings": transactions.state_rankings(txn, flt),
        "yoy_growth": growth.yoy_growth(txn, flt),
        "top_districts": geography.top_districts(dtxn, flt),
        "type_avg_value": transactions.type_avg_value(txn, flt),
        "quarter_pattern": transactions.quarter_pattern(txn, flt),
        "user_engagement": users.user_engagement(duser, flt),
        "top_bottom_states": transactions.top_bottom_states(txn, flt),
        "transaction_mix": transactions.transaction_mix(txn, flt),
        "insurance_trends": insurance.insurance_trends(ins, flt),
        "insurance_penetration": insurance.insurance_penetration(txn, ins, flt),
        "insurance_yoy": insurance.insurance_yoy(ins, flt),
        "device_share": users.device_share(dev, flt),
        "type_quarter_trend": transactions.type_quarter_trend(txn, flt),
        "registration_trend": users.registration_trend(duser, flt),
        "top_registered_states": users.top_registered_states(duser, flt),
        "state_quarter_trends": transactions.state_quarter_trends(txn, flt),
        "seasonality_index": growth.seasonality_index(txn, flt),
        "state_volatility": transactions.state_volatility(txn, flt),
        "state_cagr_share": growth.state_cagr_share(txn, flt),
        "merchant_p2p_share": transactions.merchant_p2p_share(txn, flt),
        "state_type_avg_value": transactions.state_type_avg_value(txn, flt),
        "type_value_distribution": transactions.type_value_distribution(txn, flt),
        "mix_share_matrix": reshape.mix_share_matrix(txn, flt),
        "seasonality_matrix": reshape.seasonality_matrix(txn, flt),
    })
