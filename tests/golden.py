"""Small hand-built inputs covering every movement label and the unusual rules.

Eleven subscriptions observed by three monthly snapshot runs. A cell is
(plan, status, amount text); None means the row is absent from that run.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from mrrlake import schemas

RUNS = [datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)]

ROWS = {
    # id: (owner per run, created_at text, [run1, run2, run3])
    "a": (["u1"] * 3, "2023-12-01", [("basic", "active", "10"), ("pro", "active", "20"), ("basic", "active", "15")]),
    "b": (["u2"] * 3, "2023-11-01", [("pro", "active", "20"), ("pro", "cancelled", "20"), ("pro", "cancelled", "0")]),
    "c": (["u1"] * 3, "2023-12-01", [("pro", "cancelled", "20"), ("pro", "active", "20"), ("pro", "active", "20")]),
    "d": (["u1"] * 3, "2023-12-01", [("basic", "active", "50"), ("enterprise", "active", "50"),
                                      ("enterprise", "active", "50.004")]),
    "e": (["u3"] * 3, "2023-12-01", [("basic", "active", "10"), ("basic", "active", None), ("basic", "active", "12")]),
    "f": ([None] * 3, "2023-12-01", [("basic", "active", "10")] * 3),
    "g": (["u2"] * 3, "2023-12-01", [("basic", "active", "10"), None, None]),
    "h": (["u1", "u3", "u3"], "2023-12-01", [("basic", "active", "10")] * 3),
    "i": (["u2"] * 3, "2023-12-01", [None, ("basic", "active", "19.995"), ("basic", "canceled", "20")]),
    "j": (["u3"] * 3, "2023-12-01", [("basic", "active", "10"), ("basic", "active", "30"), ("basic", "active", "10")]),
    "k": (["u5"] * 3, "2023-12-01", [("basic", "active", None)] * 3),
}

EXPECTED_LABELS = {
    "a": ["New", "Expansion", "Contraction"],
    "b": ["New", "Churn", "Churn"],
    "c": ["New", "Unchanged"],
    "d": ["New", "Unchanged"],
    "e": ["New", "Unchanged", "New"],
    "f": ["New"],
    "g": ["New"],
    "h": ["New"],
    "i": ["New", "Unchanged"],
    "j": ["New", "Expansion", "Contraction"],
    "k": ["New"],
}

USERS = [
    ("u1", " gb ", "2023-01-05"),
    ("u2", "Us", "2023-01-05"),
    ("u3", None, "2023-01-05"),
    ("u4", "fr", "2023-01-05"),
    ("u5", "DE", "2023-01-05"),
]


def extract_rows(run_no: int):
    """Raw subscription rows of one run (0-based)."""
    out = []
    for sid, (owners, created, cells) in ROWS.items():
        cell = cells[run_no]
        if cell is not None:
            plan, status, amount = cell
            out.append((sid, owners[run_no], plan, status, amount, created))
    return out


def raw_extract(spark: SparkSession, run_no: int):
    return spark.createDataFrame(extract_rows(run_no), schemas.RAW_SUBSCRIPTIONS)


def raw_extracts(spark: SparkSession):
    rows = [(RUNS[i], *r) for i in range(len(RUNS)) for r in extract_rows(i)]
    return spark.createDataFrame(rows, schemas.SUBSCRIPTION_EXTRACTS)


def raw_users(spark: SparkSession):
    return spark.createDataFrame(USERS, schemas.RAW_USERS)
