"""Declared schemas of the input tables and of the stored report."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
CODE = DecimalType(16, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEDGER = _struct(
    ("tx_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("user_key", LongType()),
    ("feature_type", IntegerType()),
    ("amount", MONEY),
    ("resulting_balance", MONEY),
    ("starting_request_id", LongType()),
    ("remittance_type", IntegerType()),
    ("card_tx_type", IntegerType()),
    ("is_offline", BooleanType()),
    ("loaded_at", TimestampNTZType()),
)

EXTERNAL = _struct(
    ("tx_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("user_key", LongType()),
    ("feature_type", IntegerType()),
    ("amount", MONEY),
    ("memo", StringType()),
    ("loaded_at", TimestampNTZType()),
)

ARCHIVE = _struct(
    ("tx_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("user_key", LongType()),
    ("feature_type", IntegerType()),
    ("amount", MONEY),
)

USERS = _struct(
    ("user_key", LongType()),
    ("user_type", IntegerType()),
    ("date_of_birth", DateType()),
    ("registered_at", TimestampNTZType()),
)

REQUESTS = _struct(
    ("request_id", LongType()),
    ("bank_transfer_type", IntegerType()),
    ("requested_at", TimestampNTZType()),
)

CATALOG = _struct(
    ("code", CODE),
    ("raw_type", IntegerType()),
    ("label", StringType()),
)

# The stored monthly report: one row per (month_key, combination).
REPORT = _struct(
    ("combination", StringType()),
    ("feature_count", LongType()),
    ("avg_age", DecimalType(15, 2)),
    ("user_count", LongType()),
    ("tx_count", LongType()),
    ("abs_volume", DecimalType(15, 2)),
    ("net_volume", DecimalType(15, 2)),
    ("rank_users", LongType()),
    ("rank_tx", LongType()),
    ("rank_volume", LongType()),
    ("composite_rank", DecimalType(10, 3)),
    ("user_share", DecimalType(10, 9)),
    ("tx_share", DecimalType(10, 9)),
    ("volume_share", DecimalType(10, 9)),
    ("composite_share", DecimalType(10, 9)),
    ("avg_ticket", DecimalType(15, 2)),
    ("avg_balance", DecimalType(15, 2)),
    ("tx_per_user", DecimalType(15, 2)),
    ("volume_per_user", DecimalType(15, 2)),
    ("tx_count_list", StringType()),
    ("net_volume_list", StringType()),
    ("abs_volume_list", StringType()),
    ("avg_balance_list", StringType()),
    ("volume_per_user_list", StringType()),
    ("tx_per_user_list", StringType()),
    ("avg_ticket_list", StringType()),
    ("tx_rate_list", StringType()),
    ("volume_rate_list", StringType()),
    ("combination_names", StringType()),
    ("month_key", StringType()),
)

REPORT_COLUMNS = ["month_key"] + [f.name for f in REPORT.fields if f.name != "month_key"]
