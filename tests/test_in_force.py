"""Reports on the version in force compared with looking it up instant by instant, over histories with every fault."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from mrrlake import schemas
from mrrlake.operators import history as h
from mrrlake.operators import losses, payers, revenue
from mrrlake.operators.movements import customer_movements, label_versions

START, UNTIL, HOUR = datetime(2024, 1, 1), datetime(2025, 1, 1), timedelta(hours=1)
TRACKED = ("plan_name", "status", "mrr_amount")


@pytest.fixture(scope="module")
def versions():
    """Made-up versions that overlap, repeat, leave gaps, are empty or never end."""
    chance, out = random.Random(4), []
    for key in range(60):
        times = sorted(chance.sample(range(0, 700), 4))
        for at in times:
            start = START + timedelta(hours=12 * at)
            end = start + timedelta(hours=12 * chance.choice([0, 3, 40, 90, 200]))
            out.append({"subscription_id": f"s{key}", "user_id": chance.choice(["u1", "u2", f"v{key}", "unknown"]),
                        "plan_name": chance.choice(["a", "b", None]), "mrr_amount": chance.choice([None, *map(Decimal, "0127")]),
                        "status": chance.choice(["active", "active", "past_due", "past_due", "cancelled"]),
                        "created_at": chance.choice([None, START - 30 * HOUR, START - 24 * HOUR]), "valid_from": start,
                        "valid_to": chance.choice([None, end, end])})
    out += [v | {} for v in out[:5]]
    return out


@pytest.fixture(scope="module")
def table(spark, versions):
    return spark.createDataFrame([tuple(v[c] for c in schemas.HISTORY_COLUMNS) for v in versions], schemas.HISTORY)


def by_key(versions):
    out = defaultdict(list)
    for v in versions:
        out[v["subscription_id"]].append(v)
    return out


def in_force(rows, t):
    held = [v for v in rows if v["valid_from"] <= t and (v["valid_to"] is None or v["valid_to"] > t)]
    return max(held, key=lambda v: v["valid_from"], default=None)


def stretches(rows, same):
    """(start, end, version at the start) of each time in which ``same`` stays equal; None where nothing is in force."""
    edges = sorted({v["valid_from"] for v in rows} | {v["valid_to"] for v in rows if v["valid_to"]})
    out = []
    for t, until in zip(edges, [*edges[1:], None]):
        held = in_force(rows, t)
        value = same(held) if held else None
        if out and value is not None and out[-1][3] == value:
            out[-1][1] = until
        elif value is not None or (held is None and out):
            out.append([t, until, held, value])
    return [s[:3] for s in out if s[2]]


def test_repaired_history(table, versions):
    wanted = {(key, *[held[c] for c in schemas.HISTORY_COLUMNS[1:6]], start, end) for key, rows in by_key(versions).items()
              for start, end, held in stretches(rows, lambda v: tuple(v[c] for c in TRACKED))}
    repaired = h.repair_history(table)
    found = [tuple(r) for r in repaired.collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    assert {tuple(r) for r in h.repair_history(repaired).collect()} == wanted


def test_earlier_version_resumes(spark):
    """10.00 from January on without end and 20.00 for February: from 3 March on it is 10.00 again."""
    rows = [("s", "u", "pro", Decimal(amount), "active", None, start, end) for amount, start, end in (
        (10, datetime(2024, 1, 1), None), (20, datetime(2024, 2, 5), datetime(2024, 3, 3)))]
    table = spark.createDataFrame(rows, schemas.HISTORY)
    closing = {r["month"].month: int(r["closing_mrr"]) for r in revenue.monthly_mrr_bridge(table).collect()}
    assert closing == {month: 20 if month == 2 else 10 for month in range(1, 13)}
    by_plan = {r["month"].month: int(r["closing_mrr"]) for r in revenue.mrr_bridge_by_plan(table).collect()}
    cohort = {r["month"].month: int(r["active_mrr"]) for r in revenue.subscription_cohorts(table).collect()}
    daily = {r["day"]: int(r["active_mrr"]) for r in revenue.running_active_mrr(table, date(2024, 3, 1), 4).collect()}
    assert by_plan == closing == cohort
    assert daily == {date(2024, 3, 1): 20, date(2024, 3, 2): 10, date(2024, 3, 3): 10, date(2024, 3, 4): 10}
    moves = customer_movements(table).orderBy("movement_date").collect()
    assert [(int(r["current_mrr"]), r["mrr_movement_type"]) for r in moves] == [
        (10, "New"), (20, "Expansion"), (10, "Contraction")]


def test_past_due_alerts(table, versions):
    wanted = set()
    for key, rows in by_key(versions).items():
        for start, end, _ in stretches(rows, lambda v: (v["status"] == "past_due",)):
            alert = start + timedelta(days=14)
            if in_force(rows, start)["status"] == "past_due" and alert <= UNTIL and (end is None or end >= alert):
                held = in_force(rows, alert - timedelta(microseconds=1))
                wanted.add((key, start, alert, held["user_id"], held["plan_name"], held["mrr_amount"]))
    found = [tuple(r) for r in losses.past_due_alerts(table, UNTIL).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted


def test_plan_survival(table, versions):
    lives = defaultdict(list)
    for rows in by_key(versions).values():
        first = min(rows, key=lambda v: v["valid_from"])
        entry, created = first["valid_from"], first["created_at"]
        times = sorted({v["valid_from"] for v in rows} | {v["valid_to"] for v in rows if v["valid_to"]})
        lost = next((t for t in times if t >= entry and (in_force(rows, t) or {"status": "cancelled"})["status"]
                     == "cancelled"), None)
        if created and created <= entry and lost != entry:
            gone = lost is not None and lost <= UNTIL
            lives[first["plan_name"]].append(((entry - created).days, ((lost if gone else UNTIL) - created).days, gone))
    wanted = {}
    for plan, known in lives.items():
        share = 1.0
        for age in sorted({end for _, end, gone in known if gone}):
            risk = sum(entry <= age <= end for entry, end, _ in known)
            lost = sum(end == age and gone for _, end, gone in known)
            share *= 1 - lost / risk
            wanted[plan, age] = (risk, lost, pytest.approx(share))
    found = {(r[0], r[1]): tuple(r)[2:] for r in losses.plan_survival(table, UNTIL).collect()}
    assert found == wanted and len(found) > 10


def test_losses_after_changes(spark, table, versions):
    sound = h.repair_history(table)
    rows = [r.asDict() for r in sound.collect()]
    deletions = [(i, f"s{i}", START + timedelta(hours=12 * i), None) for i in range(0, 60, 3)]
    deletions += [(99, r["subscription_id"], r["valid_from"], None) for r in rows[::7]]
    gone = {(key, at) for _, key, at, _ in deletions} | {
        (r["subscription_id"], r["valid_from"]) for r in rows if r["status"] == "cancelled"}
    labels = {(r["subscription_id"], r["valid_from"]): r["mrr_movement_type"]
              for r in label_versions(sound).collect()}
    wanted = defaultdict(lambda: [0, 0])
    for r in rows:
        key, at, span = r["subscription_id"], r["valid_from"], timedelta(days=60)
        if r["status"] == "active" and at <= UNTIL - span:
            count = wanted[r["plan_name"], labels[key, at]]
            count[0] += 1
            count[1] += any(k == key and at < t <= at + span for k, t in gone)
    table = spark.createDataFrame(deletions + deletions[:3], schemas.SUBSCRIPTION_DELETIONS)
    found = {(r[0], r[1]): [r[2], r[3]] for r in losses.losses_after_changes(sound, table, UNTIL).collect()}
    assert found == dict(wanted)


def test_lifetime_revenue(table, versions):
    earned, days = defaultdict(Decimal), defaultdict(set)
    for rows in by_key(versions).values():
        day = START
        while day.date() <= date(2024, 12, 20):
            held = in_force(rows, day)
            if held and held["status"] == "active" and held["mrr_amount"] and held["user_id"] != "unknown":
                earned[held["user_id"], day.month] += held["mrr_amount"]
                days[held["user_id"]].add(day.date())
            day += timedelta(days=1)
    total = defaultdict(Decimal)
    for (user, month), amount in earned.items():
        length = (date(2024 + month // 12, month % 12 + 1, 1) - date(2024, month, 1)).days
        total[user] += (amount / length).quantize(Decimal("0.01"), ROUND_HALF_UP)
    found = {r[0]: tuple(r)[1:] for r in revenue.customer_lifetime_revenue(table, date(2024, 12, 20)).collect()}
    assert found == {user: (min(days[user]), max(days[user]), amount) for user, amount in total.items()}


def test_payers_of_any_period(spark, table, versions):
    periods = [(date(2024, 1, 1), date(2024, 1, 1)), (date(2024, 2, 3), date(2024, 3, 9)), (date(2024, 1, 1), date(2024, 12, 30)),
               (date(2023, 1, 1), date(2023, 1, 2))]
    pieces = [(held, start, end) for rows in by_key(versions).values() for start, end, held in stretches(rows, id)]
    daily = payers.daily_payers(table, date(2024, 1, 1), 366)
    asked = spark.createDataFrame(periods, "first_day date, last_day date")
    found = {(r["first_day"], r["last_day"]): r["payers"] for r in payers.payers_in_periods(daily, asked).collect()}
    for first, last in periods:
        low, high = (datetime(d.year, d.month, d.day) for d in (first, last + timedelta(days=1)))
        exact = {v["user_id"] for v, start, end in pieces if v["status"] == "active" and v["mrr_amount"]
                 and v["user_id"] != "unknown" and start < high and (end is None or end > low)}
        assert abs(found[first, last] - len(exact)) <= 0.02 * len(exact)


def test_mrr_cube(spark, table, versions):
    """Made-up owners that move, are listed twice or not at all, or have no country or no id."""
    chance, users = random.Random(8), []
    for user in ["u1", "u2", *(f"v{i}" for i in range(0, 60, 2))]:
        for month in sorted(chance.sample(range(1, 12), 2)):
            users.append({"user_id": user, "country": chance.choice(["DE", "FR", None]),
                          "valid_from": datetime(2024, month, 9), "valid_to": chance.choice([None, datetime(2024, 12, 5)])})
    users += users[:6]
    known, wanted = defaultdict(list), defaultdict(lambda: [0, set(), Decimal(0)])
    for u in users:
        known[u["user_id"]].append(u)
    users.append({"user_id": None, "country": "IT", "valid_from": START, "valid_to": None})
    for month in range(1, 13):
        end = datetime(2024 + month // 12, month % 12 + 1, 1)
        for rows in by_key(versions).values():
            held = in_force(rows, end)
            if held and held["status"] == "active":
                owner = None if held["user_id"] == "v8" else held["user_id"]
                country = (in_force(known[owner], end) or {"country": None})["country"]
                for plan in ((False, held["plan_name"]), (True, None)):
                    for place in ((False, country), (True, None)):
                        cell = wanted[date(2024, month, 1), *plan, *place]
                        cell[0] += 1
                        cell[1] |= {owner} - {"unknown", None}
                        cell[2] += held["mrr_amount"] or 0
    schema = "user_id string, country string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    cube = revenue.mrr_cube(table.replace("v8", None, "user_id"), spark.createDataFrame([tuple(u.values()) for u in users], schema))
    subtotals, found, _ = cube._jdf.queryExecution().executedPlan().toString().partition("Expand")
    assert found and "user_id" not in subtotals  # they come from sums per plan and country, not from each owner again
    rows = [tuple(r) for r in cube.collect()]
    assert len(rows) == len(wanted)
    assert {r[:5]: r[5:] for r in rows} == {key: (n, len(who), mrr) for key, (n, who, mrr) in wanted.items()}
