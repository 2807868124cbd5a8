"""Revenue reports: current MRR by plan, country and customer, month-end snapshots,
the monthly MRR bridge, cohort retention and movement totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrlake.functions import clean_country, timestamp_or_fail
from mrrlake.functions.movement import ACTIVE, CANCELLED
from mrrlake.operators.history import effective_intervals
from mrrlake.operators.staging import UNKNOWN_OWNER, stage_subscriptions, stage_users
from mrrlake.operators.calendar import DayStarts, MonthStarts, coverage, in_force_totals

TOTAL = "decimal(38,2)"
def _n():
    """count(*) of the group."""
    return F.count(F.lit(1))


def live_subscriptions(raw_subs: DataFrame) -> DataFrame:
    """Staged live rows with an id; rows equal after staging (29 and 29.00) count once."""
    return stage_subscriptions(raw_subs.filter(F.col("subscription_id").isNotNull())).dropDuplicates()


def active_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status") == F.lit(ACTIVE))


def _sum_money(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def mrr_by_plan(subs: DataFrame) -> DataFrame:
    """Active subscriptions (distinct ids) and active MRR per plan name as stored."""
    return active_only(live_subscriptions(subs)).groupBy("plan_name").agg(
        F.count_distinct("subscription_id").alias("active_subscriptions"),
        _sum_money("mrr_amount").alias("active_mrr"))


def user_countries(raw_users: DataFrame) -> DataFrame:
    """Distinct (user_id, cleaned country) pairs of the users table."""
    return (raw_users.filter(F.col("user_id").isNotNull())
            .select("user_id", clean_country("country").alias("country")).dropDuplicates())


def with_owner_country(df: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Attach the owner's cleaned country; unknown owners and NULL countries get NULL.

    A sort-merge join on user_id; a hot owner (a reseller, or 'unknown') is
    split by adaptive skew-join handling, and 'unknown' matches no user.
    """
    return df.join(user_countries(raw_users), "user_id", "left")


def mrr_by_country(subs: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Active customers (distinct owners) and active MRR per owner country."""
    active = active_only(live_subscriptions(subs))
    # Collapse to one row per owner before the join so a huge owner costs one row.
    per_owner = active.groupBy("user_id").agg(F.sum("mrr_amount").alias("mrr"))
    return with_owner_country(per_owner, raw_users).groupBy("country").agg(
        F.count_distinct("user_id").alias("active_customers"),
        _sum_money("mrr").alias("active_mrr"))


def top_customers_by_mrr(subs: DataFrame, raw_users: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the highest active MRR (ties by user_id), ranked 1..n.

    Owners must be in the users table. The ranking is a top-k: each partition
    keeps its best ``n`` before the merge, so only n rows are ever ranked.
    """
    users = raw_users.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    # Aggregate per owner first, so the semi-join with the users table sees one row per owner.
    per_owner = (active_only(live_subscriptions(subs))
                 .groupBy("user_id").agg(_sum_money("mrr_amount").alias("active_mrr"),
                                         F.count_distinct("subscription_id").alias("active_subscriptions"))
                 .join(users, "user_id", "left_semi"))
    order = [F.desc("active_mrr"), F.asc("user_id")]
    top = per_owner.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
                      "user_id", "active_mrr", "active_subscriptions")


def ownerless_subscription_mrr(raw_subs: DataFrame) -> DataFrame:
    """Live subscriptions with no owner (NULL user_id) and the active MRR they carry.

    The customer dimension cannot attribute this revenue to anyone.
    """
    ownerless = stage_subscriptions(
        raw_subs.filter(F.col("user_id").isNull() & F.col("subscription_id").isNotNull()).dropDuplicates())
    is_active = F.col("status") == F.lit(ACTIVE)
    return ownerless.agg(
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.count_distinct(F.when(is_active, F.col("subscription_id"))).alias("active_subscriptions"),
        F.coalesce(F.sum(F.when(is_active, F.col("mrr_amount"))), F.lit(0)).cast(TOTAL).alias("active_mrr"))


def churned_customers(raw_subs: DataFrame) -> DataFrame:
    """Owners all of whose live rows have status exactly 'cancelled' (a NULL status disqualifies)."""
    live = raw_subs.filter(F.col("user_id").isNotNull() & F.col("subscription_id").isNotNull())
    cancelled = F.coalesce(F.col("status") == F.lit(CANCELLED), F.lit(False))
    return (live.groupBy("user_id")
            .agg(F.bool_and(cancelled).alias("all_cancelled"),
                 F.count_distinct("subscription_id").alias("subscriptions"),
                 F.max(timestamp_or_fail("created_at", "created_at")).alias("last_created_at"))
            .filter("all_cancelled").drop("all_cancelled"))


def users_without_subscriptions(raw_users: DataFrame, raw_subs: DataFrame) -> DataFrame:
    """One staged row per distinct raw user row whose id owns no live row (any status)."""
    owners = raw_subs.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    distinct_users = raw_users.filter(F.col("user_id").isNotNull()).dropDuplicates()
    return stage_users(distinct_users.join(owners, "user_id", "left_anti"))


def ownership_drift(history: DataFrame, subs: DataFrame) -> DataFrame:
    """Keys whose open version's owner differs from the live owner (owner is untracked).

    Of several open versions the latest-starting counts, of several live rows
    the one with the least owner.
    """
    live = live_subscriptions(subs).groupBy("subscription_id").agg(F.min("user_id").alias("live_user_id"))
    latest = F.max(F.struct("valid_from", "user_id"))["user_id"]
    open_v = history.filter(F.col("valid_to").isNull()).groupBy("subscription_id").agg(latest.alias("history_user_id"))
    return (open_v.join(live, "subscription_id", "inner")
            .filter(~F.col("history_user_id").eqNullSafe(F.col("live_user_id")))
            .select("subscription_id", "history_user_id", "live_user_id"))


def _active_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("status") == F.lit(ACTIVE))


def month_end_mrr(history: DataFrame, year: int = 2024) -> DataFrame:
    """Active versions and active MRR per plan in force at each month end of ``year``."""
    cal = MonthStarts(date(year, 2, 1), 12)
    totals = in_force_totals(_active_versions(history), cal, ["plan_name"])
    return totals.filter(F.col("count") > 0).select(
        cal.label(F.col("k"), 1).alias("month"), "plan_name",
        F.col("count").alias("active_subscriptions"), F.col("amount").alias("active_mrr"))


def monthly_mrr_bridge(history: DataFrame, year: int = 2024) -> DataFrame:
    """Opening, new, expansion, contraction, churned and closing MRR for each month of ``year``.

    A subscription's MRR at an instant is its in-force version's amount when
    that version is active with a non-NULL amount, else 0. Opening and closing
    totals come from the running in-force sums. Only months in which a
    subscription's in-force active version changes can move MRR, so each
    active version emits at most two boundary rows (the month it starts
    counting and the month it stops); grouping them per (subscription, month)
    pairs the opening and closing amounts of every change.
    """
    cal = MonthStarts(date(year, 1, 1), 13)
    paying = _active_versions(effective_intervals(history)).filter(F.col("mrr_amount").isNotNull())
    totals = in_force_totals(paying, cal, [])
    level = totals.select(F.col("k"), F.col("amount"))
    opening = level.filter(F.col("k") < 12).select("k", F.col("amount").alias("opening_mrr"))
    closing = level.filter(F.col("k") > 0).select((F.col("k") - 1).alias("k"), F.col("amount").alias("closing_mrr"))

    cov = coverage(paying, cal).filter(F.col("_a") < F.col("_b"))
    amt = F.col("mrr_amount").cast(TOTAL)
    zero = F.lit(0).cast(TOTAL)
    edges = cov.select(
        "subscription_id",
        F.explode(F.array(
            # first instant counted is the close of the month before it
            F.struct((F.col("_a") - 1).alias("k"), zero.alias("o"), amt.alias("c")),
            # last instant counted is the opening of the month it ends in
            F.struct((F.col("_b") - 1).alias("k"), amt.alias("o"), zero.alias("c")),
        )).alias("e"),
    ).select("subscription_id", "e.k", "e.o", "e.c").filter((F.col("k") >= 0) & (F.col("k") < 12))
    pairs = edges.groupBy("subscription_id", "k").agg(F.sum("o").alias("o"), F.sum("c").alias("c"))
    o, c = F.col("o"), F.col("c")
    moves = pairs.groupBy("k").agg(
        F.sum(F.when((o == 0) & (c > 0), c)).alias("new_mrr"),
        F.sum(F.when((o > 0) & (o < c), c - o)).alias("expansion_mrr"),
        F.sum(F.when((c > 0) & (c < o), o - c)).alias("contraction_mrr"),
        F.sum(F.when((o > 0) & (c == 0), o)).alias("churned_mrr"),
    )
    months = opening.join(closing, "k").join(moves, "k", "left")
    return months.select(
        cal.label(F.col("k")).alias("month"),
        F.col("opening_mrr").cast(TOTAL).alias("opening_mrr"),
        *[F.coalesce(F.col(n), zero).cast(TOTAL).alias(n)
          for n in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")],
        F.col("closing_mrr").cast(TOTAL).alias("closing_mrr"),
    )


def mrr_bridge_by_plan(history: DataFrame, year: int = 2024) -> DataFrame:
    """The monthly bridge per plan: a change of plan moves MRR out of one plan and into the other.

    As in the bridge of all plans, each paying version gives at most two rows
    to the months in which it starts or stops counting.
    """
    cal = MonthStarts(date(year, 1, 1), 13)
    paying = _active_versions(effective_intervals(history)).filter(F.col("mrr_amount") > 0)
    k, plan = F.col("k"), F.col("plan_name")

    def entries(*found):
        """One row (k, plan_name, part, amount) for each of the (k, plan, part, amount) that has an amount."""
        rows = F.array(*[F.struct(m.alias("k"), p.alias("plan_name"), F.lit(part).alias("part"),
                                  amount.cast(TOTAL).alias("amount")) for m, p, part, amount in found])
        return F.inline(F.filter(rows, lambda row: row["amount"] > 0))

    levels = in_force_totals(paying, cal, ["plan_name"]).select(entries(
        (k, plan, "opening_mrr", F.col("amount")), (k - 1, plan, "closing_mrr", F.col("amount"))))
    amount = F.col("mrr_amount")
    edges = coverage(paying, cal).filter("_a < _b").select("subscription_id", F.inline(F.array(
        F.struct((F.col("_b") - 1).alias("k"), amount.alias("o"), plan.alias("p"), F.lit(0).cast("decimal(10,2)").alias("c"),
                 F.lit(None).cast("string").alias("q")),
        F.struct((F.col("_a") - 1).alias("k"), F.lit(0).cast("decimal(10,2)").alias("o"),
                 F.lit(None).cast("string").alias("p"), amount.alias("c"), plan.alias("q")))))
    pairs = edges.groupBy("subscription_id", "k").agg(
        F.sum("o").alias("o"), F.max("p").alias("p"), F.sum("c").alias("c"), F.max("q").alias("q"))
    o, p, c, q = (F.col(name) for name in "opcq")
    both = (o > 0) & (c > 0)
    stays, moves = both & p.eqNullSafe(q), both & ~p.eqNullSafe(q)
    changes = pairs.select(entries(
        (k, q, "new_mrr", F.when(o == 0, c)), (k, p, "churned_mrr", F.when(c == 0, o)),
        (k, p, "expansion_mrr", F.when(stays, c - o)), (k, p, "contraction_mrr", F.when(stays, o - c)),
        (k, q, "moved_in_mrr", F.when(moves, c)), (k, p, "moved_out_mrr", F.when(moves, o))))
    parts = ["opening_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "moved_in_mrr", "moved_out_mrr",
             "churned_mrr", "closing_mrr"]
    return (levels.unionByName(changes).filter((k >= 0) & (k < 12)).groupBy("k", "plan_name")
            .agg(*[F.coalesce(F.sum(F.when(F.col("part") == name, F.col("amount"))), F.lit(0)).cast(TOTAL).alias(name)
                   for name in parts])
            .select(cal.label(k).alias("month"), "plan_name", *parts))


def subscription_cohorts(history: DataFrame, year: int = 2024) -> DataFrame:
    """Per cohort (month of a key's first valid_from) and month end of ``year`` not before it:
    cohort size, active keys and their MRR."""
    cal = MonthStarts(date(year, 2, 1), 12)
    first_month = F.trunc(F.min("valid_from").over(Window.partitionBy("subscription_id")), "month")
    recorded = history.withColumn("cohort_month", first_month)
    with_cohort = effective_intervals(recorded)
    sizes = (recorded.select("subscription_id", "cohort_month").distinct()
             .groupBy("cohort_month").agg(_n().alias("cohort_size")))
    active = in_force_totals(_active_versions(with_cohort), cal, ["cohort_month"])
    # Month k covers month-start labels year-01 .. year-12; a cohort appears
    # from its own month on (cohorts before the year get all twelve).
    first_k = F.greatest(
        (F.year("cohort_month") - year) * 12 + F.month("cohort_month") - 1, F.lit(0))
    grid = sizes.filter(first_k <= 11).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(first_k, F.lit(11))).alias("k"))
    out = grid.join(active, ["cohort_month", "k"], "left")
    return out.select(
        "cohort_month", cal.label(F.col("k"), 1).alias("month"), "cohort_size",
        F.coalesce("count", F.lit(0)).cast("long").alias("active_subscriptions"),
        F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("active_mrr"))


def movement_totals_by_month(fact: DataFrame) -> DataFrame:
    """Movements and net MRR change (current minus previous, both non-NULL) per month and type."""
    delta = F.col("current_mrr") - F.col("previous_mrr")
    return fact.groupBy(F.trunc("movement_date", "month").alias("month"), "mrr_movement_type").agg(
        _n().alias("movements"), F.coalesce(F.sum(delta), F.lit(0)).cast(TOTAL).alias("net_change"))


def movements_by_country_month(fact: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Movements per owner country, month and type.

    Movements are first counted per (owner, month, type), so the join to the
    users table sees one row per owner-month-type, not one per movement. A
    movement counts once per distinct raw row of its owner.
    """
    per_owner = fact.groupBy("user_id", F.trunc("movement_date", "month").alias("month"),
                             "mrr_movement_type").agg(_n().alias("movements"))
    # Each distinct raw user row is a match, so a user with two different rows counts under each.
    user_rows = (raw_users.filter(F.col("user_id").isNotNull()).dropDuplicates()
                 .select("user_id", clean_country("country").alias("country")))
    return (per_owner.join(user_rows, "user_id", "left")
            .groupBy("country", "month", "mrr_movement_type")
            .agg(F.sum("movements").cast("long").alias("movements")))


def running_active_mrr(history: DataFrame, start: date, days: int) -> DataFrame:
    """End-of-day active subscriptions and MRR for ``days`` days from ``start``."""
    cal = DayStarts(date.fromordinal(start.toordinal() + 1), days)
    totals = in_force_totals(_active_versions(effective_intervals(history)), cal, [])
    return totals.select(cal.label(F.col("k"), 1).alias("day"),
                         F.col("count").alias("active_subscriptions"), F.col("amount").alias("active_mrr"))


def revenue_retention(history: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly net and gross revenue retention of the owners paying at the start of each month.

    For month M: owners with MRR > 0 at midnight starting M (their starting
    MRR), and the same owners' MRR at midnight starting the next month.
    net_retention = ending / starting MRR (expansion counts, new owners do
    not); gross_retention caps each owner's ending MRR at their starting MRR.
    Owner MRR is the sum over their subscriptions' versions in force (active,
    non-NULL amount), using the owner recorded on the version.
    """
    cal = MonthStarts(date(year, 1, 1), 13)
    paying = _active_versions(effective_intervals(history)).filter(F.col("mrr_amount").isNotNull())
    per_owner = in_force_totals(paying, cal, ["user_id"]).select("user_id", "k", F.col("amount").alias("mrr"))
    nxt = per_owner.select("user_id", (F.col("k") - 1).alias("k"), F.col("mrr").alias("end_mrr"))
    pairs = per_owner.filter((F.col("k") < 12) & (F.col("mrr") > 0)).join(nxt, ["user_id", "k"], "left")
    end = F.coalesce(F.col("end_mrr"), F.lit(0))
    monthly = pairs.groupBy("k").agg(
        F.count(F.lit(1)).alias("starting_customers"),
        F.sum("mrr").cast(TOTAL).alias("starting_mrr"),
        F.sum(end).cast(TOTAL).alias("ending_mrr"),
        F.sum(F.least(end, F.col("mrr"))).cast(TOTAL).alias("retained_mrr"),
        F.count_if(end > 0).alias("retained_customers"))
    return monthly.select(
        cal.label(F.col("k")).alias("month"), "starting_customers", "retained_customers", "starting_mrr",
        "ending_mrr",
        F.round(F.col("ending_mrr") / F.col("starting_mrr"), 6).cast("double").alias("net_retention"),
        F.round(F.col("retained_mrr") / F.col("starting_mrr"), 6).cast("double").alias("gross_retention"))


def mrr_cube(history: DataFrame, user_history: DataFrame, year: int = 2024) -> DataFrame:
    """Month-end subscriptions, customers and MRR by plan and by the owner's country then, with all subtotals.

    Subscriptions are summed per owner, plan and month before they meet the
    owners' countries, so an owner of very many costs a row per plan and month.
    Customers are counted where they meet their countries; only sums by plan and
    country go into the subtotals.
    A row's ``all_plans`` or ``all_countries`` tells a subtotal from a NULL.
    """
    cal = MonthStarts(date(year, 2, 1), 12)

    def at_month_ends(versions: DataFrame) -> DataFrame:
        held = coverage(versions, cal).filter("_a < _b")
        return held.withColumn("k", F.explode(F.sequence(F.col("_a"), F.col("_b") - 1)))

    owned = (at_month_ends(_active_versions(effective_intervals(history))).groupBy("k", "plan_name", "user_id")
             .agg(_n().alias("subscriptions"), _sum_money("mrr_amount").alias("mrr")))
    countries = at_month_ends(effective_intervals(user_history, "user_id")).select("k", "user_id", "country")
    k, plan, country = F.col("k"), F.col("plan_name"), F.col("country")
    # Each customer counts at its first plan and country of a month. The join needs the same partitions and order.
    owner = Window.partitionBy("k", "user_id")
    by_country = owner.orderBy("country")
    owned = owned.withColumn("first_plan", F.row_number().over(owner.orderBy("plan_name")) == 1)
    countries = countries.repartition("k", "user_id").withColumns({
        "first_country": F.row_number().over(by_country) == 1,
        "new_country": F.row_number().over(by_country) == F.rank().over(by_country)})
    customer, first_plan = F.col("user_id") != UNKNOWN_OWNER, F.col("first_plan")
    first_country, new_country = (F.coalesce(name, F.lit(True)) for name in ("first_country", "new_country"))
    cells = owned.join(countries, ["k", "user_id"], "left").groupBy("k", "plan_name", "country").agg(
        F.sum("subscriptions").alias("subscriptions"), F.sum("mrr").alias("mrr"),
        F.count_if(customer & first_plan & first_country).alias("in_all"),
        F.count_if(customer & first_plan & new_country).alias("in_country"),
        F.count_if(customer & first_country).alias("in_plan"),
        F.count_if(customer & new_country).alias("in_both"))
    all_plans, all_countries = F.grouping("plan_name") == 1, F.grouping("country") == 1
    return (cells.groupingSets([[k, plan, country], [k, plan], [k, country], [k]], k, plan, country)
            .agg(all_plans.alias("all_plans"), all_countries.alias("all_countries"),
                 F.sum("subscriptions").alias("active_subscriptions"),
                 F.when(all_plans & all_countries, F.sum("in_all")).when(all_plans, F.sum("in_country"))
                 .when(all_countries, F.sum("in_plan")).otherwise(F.sum("in_both")).alias("customers"),
                 F.sum("mrr").cast(TOTAL).alias("active_mrr"))
            .select(cal.label(k, 1).alias("month"), "all_plans", "plan_name", "all_countries", "country",
                    "active_subscriptions", "customers", "active_mrr"))


def customer_lifetime_revenue(history: DataFrame, last_day: date) -> DataFrame:
    """What each customer has paid up to ``last_day``: every day earns its share of the month's MRR.

    A day counts with the version in force at its midnight, for that version's
    owner. Each customer's month is rounded once, so a whole month at one amount
    earns exactly that amount.
    """
    last = F.lit(last_day)
    paying = _active_versions(effective_intervals(history)).filter(
        (F.col("mrr_amount") != 0) & (F.col("user_id") != UNKNOWN_OWNER))
    midnight = F.to_date("valid_from")
    late = F.col("valid_from") > midnight.cast("timestamp_ntz")
    days = paying.withColumns({
        "first": F.when(late, F.date_add(midnight, 1)).otherwise(midnight),
        "last": F.least(F.to_date(F.col("valid_to") - F.expr("interval 1 microsecond")), last)}).filter(
        "first <= last")
    month = F.col("month")
    held = days.withColumn("month", F.explode(F.sequence(
        F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))))
    count = F.datediff(F.least("last", F.last_day(month)), F.greatest("first", month)) + 1
    monthly = held.groupBy("user_id", "month").agg(
        F.sum(F.col("mrr_amount") * count).alias("earned"), F.min("first").alias("first"), F.max("last").alias("last"))
    earned = F.round(F.col("earned") / F.dayofmonth(F.last_day(month)), 2)
    return monthly.groupBy("user_id").agg(
        F.min("first").alias("first_paid_day"), F.max("last").alias("last_paid_day"),
        F.sum(earned).cast(TOTAL).alias("lifetime_revenue"))
