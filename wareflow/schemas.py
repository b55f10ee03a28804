"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, DateType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

_TYPES = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
    "TIMESTAMP": TimestampType(), "DATE": DateType(), "BINARY": BinaryType(),
}


def schema_of(columns: str) -> StructType:
    """Schema from ``"name TYPE, ..."`` text over the simple types above."""
    fields = []
    for item in columns.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

_DDL = {
    "item_states": "shk_id BIGINT, dt TIMESTAMP, is_deleted INT, state_id STRING, wh_id BIGINT",
    "state_feed": "topic_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, value BINARY",
    "landing_lines": "file_name STRING, line_no INT, line STRING, landed_at TIMESTAMP",
    "warehouses": "wh_id BIGINT, wh_name STRING, is_partner_sc INT, updated_at TIMESTAMP",
    "staff": "employee_id BIGINT, wh_id BIGINT",
    "sorting_center_facts": (
        "wh_id BIGINT, office_id BIGINT, dt_date DATE, qty_export BIGINT, "
        "qty_arrived BIGINT, qty_sort BIGINT, qty_third_party_shipment BIGINT, "
        "received_shks_qty BIGINT, loaded_at TIMESTAMP"
    ),
    "export_mart": "wh_id BIGINT, dt_date DATE, total_qty_export BIGINT, dt_load TIMESTAMP",
    "export_payloads": "payload_id BIGINT, sent_at TIMESTAMP, body STRING",
    "serving_rows": "index BIGINT, wh_id BIGINT, dt_date TIMESTAMP, total_qty_export BIGINT",
    "stage_rows": "shk_id BIGINT, state_id STRING, wh_id BIGINT, dt TIMESTAMP, dt_load TIMESTAMP",
    "current_rows": "shk_id BIGINT, state_id STRING, wh_id BIGINT, dt TIMESTAMP, dt_load TIMESTAMP",
    "layer_loads": "shk_id BIGINT, state_id STRING, wh_id BIGINT, dt TIMESTAMP, dt_load TIMESTAMP",
}

SCHEMAS: dict[str, StructType] = {k: schema_of(v) for k, v in _DDL.items()}

# Columns of a staging or current layer row.
LAYER_COLUMNS = ("shk_id", "state_id", "wh_id", "dt", "dt_load")
# Columns of an item-state event.
STATE_COLUMNS = ("shk_id", "dt", "is_deleted", "state_id", "wh_id")
# The five measures of a sorting-center fact row.
MEASURES = (
    "qty_export", "qty_arrived", "qty_sort", "qty_third_party_shipment", "received_shks_qty",
)


def with_columns(schema: StructType, columns: str) -> StructType:
    """A new schema: ``schema`` followed by ``"name TYPE, ..."`` columns."""
    return StructType(list(schema.fields) + list(schema_of(columns).fields))
