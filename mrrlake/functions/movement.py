"""Movement labels and movement keys of the MRR fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mrrlake.functions.util import as_col

# The labels a version can receive, in the order the rules are tried.
MOVEMENT_TYPES = ("New", "Churn", "Expansion", "Contraction", "Unchanged")

# The labels the fact's accepted-values check allows ('Unchanged' is not one).
ACCEPTED_MOVEMENT_TYPES = ("New", "Expansion", "Contraction", "Churn")

# Only this exact status text counts as a cancellation ('Cancelled' does not).
CANCELLED = "cancelled"
ACTIVE = "active"


def classify_movement(current, previous, status) -> Column:
    """Label a version by comparing its MRR with the previous version's; first match wins.

    previous NULL -> New; status exactly 'cancelled' -> Churn; rise -> Expansion;
    fall -> Contraction; anything else (equal, or a NULL current amount) -> Unchanged.
    """
    current, previous, status = as_col(current), as_col(previous), as_col(status)
    return (
        F.when(previous.isNull(), F.lit("New"))
        .when(status == F.lit(CANCELLED), F.lit("Churn"))
        .when(current > previous, F.lit("Expansion"))
        .when(current < previous, F.lit("Contraction"))
        .otherwise(F.lit("Unchanged"))
    )


def timestamp_text(ts) -> Column:
    """A zone-less timestamp as 'yyyy-MM-dd HH:mm:ss.SSS', independent of the session time zone.

    ``date_format`` routes zone-less values through the session zone and can shift
    them across a daylight-saving gap, so the text is assembled from the value's
    own fields instead.
    """
    ts = as_col(ts)
    whole = F.substring(ts.cast("string"), 1, 19)
    millis = (F.floor(F.date_part(F.lit("SECOND"), ts) * 1000) % 1000).cast("int")
    return F.concat(whole, F.lit("."), F.lpad(millis.cast("string"), 3, "0"))


def movement_key(subscription_id, ts) -> Column:
    """MD5 (lower-case hex) of ``subscription_id || '-' || timestamp text``; NULL if either is NULL."""
    return F.md5(F.concat(as_col(subscription_id), F.lit("-"), timestamp_text(ts)))
