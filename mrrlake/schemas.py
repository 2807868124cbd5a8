"""Declared schemas of the input and output relations.

Raw tables are read with an all-text schema, exactly as loaded; typing happens
in staging where a bad value can be reported instead of silently inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(38, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_USERS = _struct(("user_id", S), ("country", S), ("signup_date", S))

RAW_SUBSCRIPTIONS = _struct(
    ("subscription_id", S), ("user_id", S), ("plan_name", S),
    ("status", S), ("mrr_amount", S), ("created_at", S),
)

SUBSCRIPTION_EXTRACTS = _struct(("extracted_at", TS), *[(f.name, S) for f in RAW_SUBSCRIPTIONS.fields])

SUBSCRIPTION_CHANGES = _struct(
    ("change_id", T.LongType()),
    *[(f.name, S) for f in RAW_SUBSCRIPTIONS.fields],
    ("changed_at", TS), ("received_at", TS),
)

SUBSCRIPTION_DELETIONS = _struct(("deletion_id", T.LongType()), ("subscription_id", S), ("deleted_at", TS),
                                 ("received_at", TS))

HISTORY = _struct(
    ("subscription_id", S), ("user_id", S), ("plan_name", S), ("mrr_amount", MONEY),
    ("status", S), ("created_at", TS), ("valid_from", TS), ("valid_to", TS),
)

USER_HISTORY = _struct(("user_id", S), ("country", S), ("signup_date", TS), ("valid_from", TS), ("valid_to", TS))

SUBSCRIPTION_PRICES = _struct(("subscription_id", S), ("starts_at", TS), ("billing_interval", S), ("currency", S),
                              ("price", MONEY))

EXCHANGE_RATES = _struct(("currency", S), ("published_at", TS), ("usd_per_unit", T.DecimalType(10, 6)))

STAGED_USERS = _struct(("user_id", S), ("country", S), ("signup_date", TS))

STAGED_SUBSCRIPTIONS = _struct(
    ("subscription_id", S), ("user_id", S), ("plan_name", S),
    ("status", S), ("mrr_amount", MONEY), ("created_at", TS),
)

# Input tables by name, each stored as ``<root>/<name>.parquet``.
TABLES = {
    "raw_users": RAW_USERS,
    "raw_subscriptions": RAW_SUBSCRIPTIONS,
    "subscription_extracts": SUBSCRIPTION_EXTRACTS,
    "subscription_history": HISTORY,
    "subscription_changes": SUBSCRIPTION_CHANGES,
    "subscription_deletions": SUBSCRIPTION_DELETIONS,
    "user_history": USER_HISTORY,
    "subscription_prices": SUBSCRIPTION_PRICES,
    "exchange_rates": EXCHANGE_RATES,
}

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
