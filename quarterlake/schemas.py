"""Table schemas and domain constants."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# Marker used in the state column for national (country-wide) rows.
NATIONAL = "All"
COUNTRY = "India"

# The five transaction types the dashboard offers, as they appear in the data.
P2P = "Peer-to-peer payments"
MERCHANT = "Merchant payments"
RECHARGE = "Recharge & bill payments"
FINANCIAL = "Financial Services"
OTHERS = "Others"

# Output column for each of the five transaction types, in display order.
TYPE_COLUMNS = [
    ("p2p", P2P),
    ("merchant", MERCHANT),
    ("recharge_bill", RECHARGE),
    ("financial_services", FINANCIAL),
    ("others", OTHERS),
]

# Fallback brand written when a user file only gives a total.
ALL_DEVICES = "All Devices"

_KEYS = [
    StructField("country", StringType()),
    StructField("state", StringType()),
    StructField("year", IntegerType()),
    StructField("quarter", IntegerType()),
]


def _table(*fields: tuple[str, object]) -> StructType:
    return StructType(_KEYS + [StructField(n, t()) for n, t in fields])


FACT_SCHEMAS: dict[str, StructType] = {
    "aggregated_transaction": _table(("transaction_type", StringType), ("count", LongType), ("amount", DoubleType)),
    "aggregated_insurance": _table(("insurance_type", StringType), ("count", LongType), ("amount", DoubleType)),
    "aggregated_user": _table(("device_brand", StringType), ("user_count", LongType), ("user_percentage", DoubleType)),
    "map_transaction": _table(("district", StringType), ("count", LongType), ("amount", DoubleType)),
    "map_user": _table(("district", StringType), ("registered_users", LongType), ("app_opens", LongType)),
    "top_transaction": _table(("entity_name", StringType), ("entity_type", StringType), ("count", LongType), ("amount", DoubleType)),
    "top_user": _table(("entity_name", StringType), ("entity_type", StringType), ("registered_users", LongType)),
    "device_usage": _table(("brand_name", StringType), ("registered_users", LongType), ("app_opens", LongType)),
}

# Dataset folder of the JSON tree -> fact table it loads into.
DATASET_TABLES: dict[str, str] = {
    "aggregated/transaction": "aggregated_transaction",
    "aggregated/insurance": "aggregated_insurance",
    "aggregated/user": "aggregated_user",
    "map/transaction/hover": "map_transaction",
    "map/user/hover": "map_user",
    "top/transaction": "top_transaction",
    "top/user": "top_user",
}
WAREHOUSE_TABLES = list(DATASET_TABLES.values())

DELIVERY_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("content", StringType()),
])
