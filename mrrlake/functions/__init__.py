"""Column expressions: parsing of raw text, movement labels and keys."""

from mrrlake.functions.parsing import (
    clean_country,
    is_datetime_text,
    is_plain_decimal,
    money_or_fail,
    parse_money,
    parse_timestamp,
    timestamp_or_fail,
)
from mrrlake.functions.movement import (
    ACCEPTED_MOVEMENT_TYPES,
    MOVEMENT_TYPES,
    classify_movement,
    movement_key,
    timestamp_text,
)

__all__ = [
    "ACCEPTED_MOVEMENT_TYPES",
    "MOVEMENT_TYPES",
    "classify_movement",
    "clean_country",
    "is_datetime_text",
    "is_plain_decimal",
    "money_or_fail",
    "movement_key",
    "parse_money",
    "parse_timestamp",
    "timestamp_or_fail",
    "timestamp_text",
]
