"""Declared schemas of every input and landed table.

Nothing is inferred from data: each reader passes one of these.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed user-behaviour events; ts is event time in epoch seconds.
BEHAVIOR_LOG = _s(
    ("log_offset", LongType()),
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("category_id", IntegerType()),
    ("behavior", StringType()),
    ("ts", LongType()),
)

# Raw CSV lines with their line numbers.
BEHAVIOR_LINES = _s(("line_no", LongType()), ("line", StringType()))

TENANT = _s(("id", LongType()), ("name", StringType()))

MACHINE = _s(
    ("id", LongType()),
    ("tenant_id", LongType()),
    ("machine_name", StringType()),
    ("category_id", IntegerType()),
    ("brand_id", IntegerType()),
    ("model_id", IntegerType()),
    ("factory_company", StringType()),
    ("machine_age", LongType()),
    ("origin_worth", DoubleType()),
    ("created_at", TimestampType()),
)

TEXT_LINES = _s(("line_id", LongType()), ("arrival_ts", TimestampType()), ("value", StringType()))

DISORDERED_EVENTS = _s(("event_id", LongType()), ("event_time", TimestampType()))

BOARD_WRITES = _s(
    ("batch_id", LongType()),
    ("write_seq", LongType()),
    ("set_key", StringType()),
    ("score", DoubleType()),
    ("member", StringType()),
)

TABLE_SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG,
    "behavior_lines": BEHAVIOR_LINES,
    "tenant": TENANT,
    "machine": MACHINE,
    "text_lines": TEXT_LINES,
    "disordered_events": DISORDERED_EVENTS,
    "board_writes": BOARD_WRITES,
}
