"""Subscription history as a type 2 slowly changing dimension.

A version of a subscription starts when a run first sees its key, or sees a
tracked column (plan_name, status, mrr_amount by default) differ NULL-safely
from the key's open version. The run time that opens a version closes the one
before it, so intervals are ``[valid_from, valid_to)`` and the open version has
a NULL ``valid_to``. Keys that leave the source stay open.

Every way of advancing the history -- a first run, one snapshot run, a replay
of many dated extracts, or a feed of individual changes -- is the same fold:
take each key's open version (if any) as its starting state, add the new
observations in time order, and keep the observations that differ from their
predecessor. The fold is a single window pass partitioned by key, so any
number of runs costs one shuffle and one sort of the open versions and the new
rows; closed versions are not shuffled.

Any table can keep such a history: ``key`` names its key, ``tracked`` the
columns whose changes open a version, and ``values`` all columns kept besides.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrlake.functions.util import instant, null_safe_differs

KEY = "subscription_id"
TRACKED = ("plan_name", "status", "mrr_amount")
VALUE_COLUMNS = ["user_id", "plan_name", "mrr_amount", "status", "created_at"]

_TS = "_observed_at"
_SEED = "_is_seed"
_ENDS = "_is_end"


def _fold(observations: DataFrame, key: str, tracked, value_cols: list[str],
          tie_break: str | None) -> DataFrame:
    """Fold time-stamped observations of each key into versions.

    ``observations`` has ``key``, ``value_cols``, ``_observed_at``, ``_is_seed``
    (an open version as stored) and ``_is_end`` (the key was deleted).
    Within one key and instant, exact repeats count once. Without ``tie_break``
    two different rows at one instant are a conflict and fail the job; with it,
    a deletion or else the row with the greatest ``tie_break`` value is the
    state at that instant.
    """
    if tie_break:
        order = [F.col(_TS), F.col(_SEED).desc(), F.col(_ENDS).desc(), F.col(tie_break).desc()]
    else:
        order = [F.col(_TS), F.col(_SEED).desc(), *[F.col(c).asc_nulls_first() for c in value_cols]]
    w_obs = Window.partitionBy(key).orderBy(*order)
    same_instant = F.coalesce(F.lag(_TS).over(w_obs) == F.col(_TS), F.lit(False))
    if tie_break:
        keep = F.col(_SEED) | ~same_instant
    else:
        differs = null_safe_differs([F.col(c) for c in value_cols],
                                    [F.lag(c).over(w_obs) for c in value_cols])
        conflict = same_instant & differs
        keep = F.when(
            conflict,
            F.raise_error(F.concat(F.lit("two different rows in one run for key "), F.col(key).cast("string"),
                                   F.lit(" at "), F.col(_TS).cast("string"))),
        ).otherwise(~same_instant)
    states = observations.withColumn("_keep", keep).filter(F.col("_keep")).drop("_keep")

    w_state = Window.partitionBy(key).orderBy(_TS)
    opens = F.lag(_TS).over(w_state).isNull() | F.lag(_ENDS).over(w_state) | null_safe_differs(
        [F.col(c) for c in tracked], [F.lag(c).over(w_state) for c in tracked])
    steps = states.withColumn("_opens", opens).filter(F.col("_opens") | F.col(_SEED) | F.col(_ENDS)).drop("_opens")
    # A version ends where the key's next version starts or the key is deleted.
    # Of several stored versions only the last is open to change; the others end with the key.
    before_seed = F.col(_SEED) & F.coalesce(F.lead(_SEED).over(w_state), F.lit(False))
    deleted_at = F.min(F.when(F.col(_ENDS), F.col(_TS))).over(w_state.rowsBetween(1, Window.unboundedFollowing))
    ended = steps.withColumn("valid_to", F.when(before_seed, deleted_at if tie_break else F.lit(None))
                             .otherwise(F.lead(_TS).over(w_state)))
    return ended.filter(~F.col(_ENDS)).select(key, *value_cols, F.col(_TS).alias("valid_from"), "valid_to")


def _observations(rows: DataFrame, ts: Column, key: str, tie_break: str | None,
                  values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    cols = [key, *values]
    extra = [F.col(tie_break)] if tie_break else []
    return rows.filter(F.col(key).isNotNull()).select(
        *cols, *extra, ts.cast("timestamp_ntz").alias(_TS), F.lit(False).alias(_SEED), F.lit(False).alias(_ENDS))


def _seeds(stored: DataFrame, key: str, tie_break: str | None, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    extra = [F.lit(None).cast("long").alias(tie_break)] if tie_break else []
    return stored.select(
        key, *values, *extra, F.col("valid_from").alias(_TS), F.lit(True).alias(_SEED), F.lit(False).alias(_ENDS))


def backfill_history(staged: DataFrame, ts_col: str = "extracted_at", key: str = KEY,
                     tracked=TRACKED, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Full history from many dated extracts in one pass, as if each had been a snapshot run.

    ``staged`` holds staged subscription rows and the run time ``ts_col``. Rows
    with a NULL key are dropped, exact repeats in a run count once, and two
    different rows for a key in one run fail the job.
    """
    return _fold(_observations(staged, F.col(ts_col), key, None, values), key, tracked, list(values), None)


def start_history(extract: DataFrame, run_ts: datetime, key: str = KEY, tracked=TRACKED,
                  values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """First run: every live key becomes an open version starting at ``run_ts``."""
    return _fold(_observations(extract, instant(run_ts), key, None, values), key, tracked, list(values), None)


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of each key."""
    return history.filter(F.col("valid_to").isNull())


def closed_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("valid_to").isNotNull())


def apply_observations(history: DataFrame, rows: DataFrame, ts: Column, key: str = KEY,
                       tracked=TRACKED, tie_break: str | None = None,
                       values: Sequence[str] = VALUE_COLUMNS, deletions: DataFrame | None = None) -> DataFrame:
    """Apply time-stamped staged rows on top of a stored history.

    The key's open version (of several, the latest) is the starting state, and
    an observation that differs from the state before it in a tracked column
    closes it and opens a new version. A key without an open version starts
    anew with its first observation. All other stored versions are returned as
    they are; closed ones pass no shuffle. Observations must be later than the
    stored versions.

    ``deletions`` (the key and deleted_at; needs a ``tie_break``) close every
    version of the key that is open then. A later observation starts anew.
    """
    steps = _seeds(current_versions(history), key, tie_break, values).unionByName(
        _observations(rows, ts, key, tie_break, values))
    if deletions is not None:
        ends = deletions.filter(F.col(key).isNotNull() & F.col("deleted_at").isNotNull()).select(
            key, F.col("deleted_at").alias(_TS), F.lit(False).alias(_SEED), F.lit(True).alias(_ENDS))
        steps = steps.unionByName(ends, allowMissingColumns=True)
    folded = _fold(steps, key, tracked, list(values), tie_break)
    return closed_versions(history).select(*folded.columns).unionByName(folded)


def latest_valid_from(history: DataFrame):
    """Greatest ``valid_from`` in the history (None when empty): one small aggregate."""
    return history.agg(F.max("valid_from")).first()[0]


def advance_history(history: DataFrame, extract: DataFrame, run_ts: datetime, key: str = KEY,
                    tracked=TRACKED, check_run_ts: bool = True,
                    values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """One snapshot run at ``run_ts``: close changed versions, open new ones, keep the rest.

    ``extract`` is the staged live table. Keys missing from it stay open;
    untracked columns of unchanged keys stay as first recorded. A ``run_ts``
    not after every stored ``valid_from`` is rejected.
    """
    if check_run_ts:
        latest = latest_valid_from(history)
        if latest is not None and run_ts <= latest:
            raise ValueError(f"run_ts {run_ts} is not after the latest stored valid_from {latest}")
    return apply_observations(history, extract, instant(run_ts), key, tracked, values=values)


def replay_extracts(history: DataFrame, extracts: DataFrame, ts_col: str = "extracted_at",
                    key: str = KEY, tracked=TRACKED, after=None) -> DataFrame:
    """Apply dated extracts in time order as successive snapshot runs, in one pass.

    Runs not later than ``after`` (by default the history's latest
    ``valid_from``) were already applied and are skipped, so a replay is
    idempotent. Equal to folding ``advance_history`` run by run.
    """
    if after is None:
        after = latest_valid_from(history)
    if after is not None:
        extracts = extracts.filter(F.col(ts_col) > instant(after))
    return apply_observations(history, extracts, F.col(ts_col), key, tracked)


def run_counts(history: DataFrame, extracts: DataFrame, ts_col: str = "extracted_at", key: str = KEY,
               tracked=TRACKED) -> DataFrame:
    """How many keys each run over dated extracts finds new, changed, same and missing.

    ``history`` is the history before the first of the runs. Keys stay open, so
    a row is compared with the key's row before it, and the missing keys of a
    run are those opened before it less those it found.
    """
    seeds = current_versions(history).select(key, *tracked, F.col("valid_from").alias(_TS), F.lit(True).alias(_SEED))
    seen = extracts.filter(F.col(key).isNotNull()).select(key, *tracked, F.col(ts_col).alias(_TS),
                                                          F.lit(False).alias(_SEED))
    order = Window.partitionBy(key).orderBy(_TS, F.desc(_SEED))
    before = F.lag(F.struct(_TS, *tracked)).over(order)
    case = (F.when(F.col("_before").isNull(), "new")
            .when(null_safe_differs([F.col(c) for c in tracked], [F.col(f"_before.{c}") for c in tracked]), "changed")
            .otherwise("same"))
    # Repeats in a run and all but the first of several open versions have a row of their kind before them.
    rows = (seeds.unionByName(seen).withColumn("_before", before)
            .filter(F.col("_before").isNull() | (~F.col(_SEED) & (F.col(f"_before.{_TS}") < F.col(_TS)))))
    runs = rows.groupBy(F.when(~F.col(_SEED), F.col(_TS)).alias("run_ts")).agg(
        *[F.count_if(case == name).alias(f"{name}_keys") for name in ("new", "changed", "same")])
    earlier = Window.orderBy(F.asc_nulls_first("run_ts")).rowsBetween(Window.unboundedPreceding, -1)
    missing = F.coalesce(F.sum("new_keys").over(earlier), F.lit(0)) - F.col("changed_keys") - F.col("same_keys")
    return runs.withColumn("missing_keys", missing).filter(F.col("run_ts").isNotNull())


def detect_changes(history: DataFrame, extract: DataFrame, key: str = KEY, tracked=TRACKED) -> DataFrame:
    """Sort every key into new, changed, same or missing (open versions vs. the extract).

    A key with several rows or open versions has changed if any pair of them differs.
    """
    h = current_versions(history).select(key, *[F.col(c).alias(f"h_{c}") for c in tracked],
                                         F.lit(True).alias("_in_history"))
    e = extract.select(key, *[F.col(c).alias(f"e_{c}") for c in tracked], F.lit(True).alias("_in_extract"))
    joined = h.join(e, key, "full")
    differs = null_safe_differs([F.col(f"h_{c}") for c in tracked], [F.col(f"e_{c}") for c in tracked])
    case = (F.when(F.col("_in_history").isNull(), F.lit("new"))
            .when(F.col("_in_extract").isNull(), F.lit("missing"))
            .when(differs, F.lit("changed"))
            .otherwise(F.lit("same")))
    # Of the cases that one key can have more than one of, 'changed' is the least.
    return joined.groupBy(key).agg(F.min(case).alias("change_case"))


def column_drift(history: DataFrame, extract: DataFrame, key: str = KEY, tracked=TRACKED) -> DataFrame:
    """Which tracked columns differ between a key's open version and its row in the extract.

    One row per key with at least one difference; with several rows or open
    versions, a column differs if any pair of them does.
    """
    h = current_versions(history).select(key, *[F.col(c).alias(f"h_{c}") for c in tracked])
    e = extract.select(key, *[F.col(c).alias(f"e_{c}") for c in tracked])
    flags = [F.max(~F.col(f"h_{c}").eqNullSafe(F.col(f"e_{c}"))).alias(f"{c}_differs") for c in tracked]
    return h.join(e, key).groupBy(key).agg(*flags).filter(F.greatest(*[F.col(f"{c}_differs") for c in tracked]))


def history_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """The version of every key in force at ``as_of``: valid_from <= as_of < valid_to."""
    t = instant(as_of)
    return history.filter((F.col("valid_from") <= t)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def effective_intervals(history: DataFrame, key: str = KEY) -> DataFrame:
    """Each version only for the times when it is in force.

    In a sound history this changes nothing. Where versions of a key overlap
    (for example two open ones), the latest-starting one is in force, and an
    earlier one resumes if it outlasts the later one: such a version gives a
    row for each of its times. Versions that are never in force have none. A
    key's overlapping versions are compared with each other, all in one window
    pass.
    """
    end = F.coalesce("valid_to", instant(datetime.max))
    by_start = Window.partitionBy(key).orderBy("valid_from", end)
    whole = by_start.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = history.withColumns({
        "_place": F.row_number().over(by_start),
        "_mixed": F.coalesce(end > F.lead("valid_from").over(by_start), F.lit(False))})
    ranked = ranked.withColumn("_mixed", F.max("_mixed").over(whole))
    times = F.struct(F.col("_place").alias("place"), F.col("valid_from").alias("from"), end.alias("to"))
    ranked = ranked.withColumn("_all", F.collect_list(F.when(F.col("_mixed"), times)).over(whole))

    def piece(since: Column, until: Column) -> Column:
        return F.struct(since.alias("from"), until.alias("to"))

    def cut(found: Column, later: Column) -> Column:
        """Go on behind a later version, keeping the time before it."""
        free = F.when((found["at"] < later["from"]) & (found["at"] < end),
                      F.array_append(found["free"], piece(found["at"], F.least(later["from"], end))))
        return F.struct(F.greatest(found["at"], later["to"]).alias("at"),
                        F.coalesce(free, found["free"]).alias("free"))

    nothing = F.array().cast("array<struct<from:timestamp_ntz,to:timestamp_ntz>>")
    free = F.aggregate(
        F.filter("_all", lambda other: (other["place"] > F.col("_place")) & (other["from"] < other["to"])),
        F.struct(F.col("valid_from").alias("at"), nothing.alias("free")), cut,
        lambda found: F.when(found["at"] < end, F.array_append(found["free"], piece(found["at"], end)))
        .otherwise(found["free"]))
    in_force = ranked.withColumn("_time", F.explode(F.when(F.col("_mixed"), free)
                                                    .otherwise(F.array(piece(F.col("valid_from"), end)))))
    return in_force.filter("_time.from < _time.to").withColumns({
        "valid_from": F.col("_time.from"),
        "valid_to": F.nullif(F.col("_time.to"), instant(datetime.max))}).select(*history.columns)


def repair_history(history: DataFrame, key: str = KEY, tracked=TRACKED,
                   values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """The history that says the same at every instant without overlaps.

    One row per unbroken stretch of time in which the version in force keeps
    its tracked columns; the others are those at the start of the stretch.
    """
    by_start = Window.partitionBy(key).orderBy("valid_from")
    goes_on = (F.lag("valid_to").over(by_start) == F.col("valid_from")) & ~null_safe_differs(
        [F.col(c) for c in tracked], [F.lag(c).over(by_start) for c in tracked])
    opens = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    stretches = effective_intervals(history, key).withColumn("_opens", opens).withColumn(
        "_stretch", F.sum("_opens").over(by_start))
    first = F.min(F.struct("valid_from", *values)).alias("first")
    return stretches.groupBy(key, "_stretch").agg(first, F.max_by("valid_to", "valid_from").alias("valid_to")).select(
        key, *[F.col(f"first.{c}").alias(c) for c in values], F.col("first.valid_from").alias("valid_from"), "valid_to")


def integrity_violations(history: DataFrame, key: str = KEY) -> DataFrame:
    """Problems per key: open-version count, empty intervals, gaps or overlaps, repeated starts.

    One window pass partitioned by key; returns (key, problem, versions).
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    per_row = history.select(
        key,
        F.col("valid_to").isNull().alias("is_open"),
        (F.col("valid_to") <= F.col("valid_from")).alias("empty"),
        F.when(nxt.isNull(), F.lit(False))
         .when(F.col("valid_to").isNull(), F.lit(True))
         .otherwise(F.col("valid_to") != nxt).alias("gap"),
        F.coalesce(nxt == F.col("valid_from"), F.lit(False)).alias("repeat"),
    )
    per_key = per_row.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("is_open").cast("long")).alias("open_versions"),
        F.max(F.coalesce(F.col("empty"), F.lit(False))).alias("empty"),
        F.max("gap").alias("gap"),
        F.max("repeat").alias("repeat"),
    )
    problems = F.array_compact(F.array(
        F.when(F.col("open_versions") == 0, F.lit("no_open_version")),
        F.when(F.col("open_versions") > 1, F.lit("several_open_versions")),
        F.when(F.col("empty"), F.lit("empty_interval")),
        F.when(F.col("gap"), F.lit("gap_or_overlap")),
        F.when(F.col("repeat"), F.lit("repeated_start")),
    ))
    return per_key.select(key, F.explode(problems).alias("problem"), "versions")
