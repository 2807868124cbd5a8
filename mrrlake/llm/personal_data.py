"""Personal data in texts, with weak labelers weighed by expectation-maximisation.

Four strict patterns find e-mail and IP addresses, card and phone numbers;
their spans are always reported. Looser patterns propose further spans
(``ann at mail dot com``, phone numbers without a country code). For every
span, labelers of three sorts say yes, no or nothing: patterns, lists of known
names, and words nearby. Expectation-maximisation finds how far each labeler
can be trusted from how they agree over the whole corpus, and its verdicts
train the classifier that decides on the looser spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.llm.spans import free_of
from mrrlake.sources.storage import materialize

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:\[at\]|\(at\)|\x20at\x20)\x20?"
                          r"[A-Za-z0-9-]{1,63}(?:\x20?(?:\[dot\]|\(dot\)|\x20dot\x20|\.)\x20?[A-Za-z0-9-]{1,63}){1,4}")
_LOCAL_PHONE = re.compile(r"(?<![A-Za-z0-9+.(-])\(?[0-9]{2,5}\)?(?:[\x20.-][0-9]{2,5}){1,4}(?![A-Za-z0-9-]|\.[0-9])")
_DIGIT = re.compile(r"[0-9]")
# Endings of common mail domains.
DOMAIN_ENDINGS = frozenset("com org net edu gov io info de fr es uk it nl eu us ca au ch at be jp".split())
# Words near personal data, and near numbers that only look like it.
NEAR = {"email": frozenset("mail email contact write reach".split()),
        "phone": frozenset("phone tel telephone call mobile cell fax dial telefon teléfono téléphone".split())}
FAR = frozenset("version isbn issn order invoice page pages chapter total year years price article".split())
LABELERS = ("pattern", "gazetteer", "context")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the strict patterns: leftmost, not overlapping within a kind; failed matches are not retried."""
    out, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                out.append(("email", start, m.end()))
                last = m.end()
    if _DIGIT.search(text):
        out += [("ip", *m.span()) for m in _IP.finditer(text)
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d):
                out.append(("card", *m.span()))
        if "+" in text:
            out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def _votes(kind: str, text: str, start: int, end: int) -> str:
    """One sign per labeler: + for yes, - for no, 0 for nothing to say."""
    span = text[start:end]
    near = set(re.findall(r"[^\W\d_]+", text[max(0, start - 40):start].lower()))
    context = "+" if near & NEAR[kind] else "-" if near & FAR else "0"
    if kind == "email":
        marks = len(re.findall(r"@|[\[(]at[\])]|[\[(]dot[\])]", span))
        pattern = "+" if marks else "-" if re.search(r"\x20at\x20.*\.", span) else "0"
        known = re.split(r"[^A-Za-z]+", span.rstrip())[-1].lower() in DOMAIN_ENDINGS
    else:
        digits = re.sub("[^0-9]", "", span)
        pattern = "+" if span[0] == "+" or re.fullmatch(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}", span) else "-"
        known = span[0] == "+" or digits[0] == "0" and digits[1:2] != "0" and 9 <= len(digits) <= 12
        known = known or len(digits) == 10 and digits[0] in "23456789" and digits[3] in "23456789"
    return pattern + ("+" if known else "-") + context


def _shape(kind: str, span: str) -> str:
    """What the final classifier sees of a span besides the votes: digits (up to 15) and marks (up to 4)."""
    digits = sum(map(str.isdigit, span))
    return f"{kind}:{min(digits, 15)}:{min(len(re.findall(r'[^A-Za-z0-9]+', span)), 4)}"


def labelled_spans(text: str) -> list[tuple[str, int, int, bool, str, str]]:
    """All spans of a text: kind, start, end, whether strict, votes and shape."""
    strict = strict_spans(text)
    loose: list[tuple[str, int, int]] = []
    for kind, pattern, needed in (("email", _SPELT_EMAIL, "at"), ("phone", _LOCAL_PHONE, None)):
        if needed is None and _DIGIT.search(text) or needed and re.search(r"[\[(\x20]at[\])\x20]", text):
            free = free_of(strict + loose)
            for m in pattern.finditer(text):
                if free(*m.span()) and (kind == "email" or 7 <= sum(map(str.isdigit, m[0])) <= 15):
                    loose.append((kind, *m.span()))
    return [(k, a, b, sure, _votes(k, text, a, b) if k in NEAR else "", _shape(k, text[a:b]) if k in NEAR else k)
            for spans, sure in ((strict, True), (loose, False)) for k, a, b in spans]


def labeler_reliability(patterns: dict[str, int], rounds: int = 50) -> tuple[np.ndarray, dict[str, float]]:
    """How often each labeler says +, - and 0 of real (row 1) and false (row 0) spans, and each pattern's chance.

    Starts from labelers that are right four times in five, and keeps that
    belief with the weight of ten spans, so that few spans cannot turn it over.
    """
    votes = np.array([["+-0".index(v) for v in p] for p in patterns])
    counts = np.array(list(patterns.values()), float)
    belief = np.array([[0.2, 0.8, 1.0], [0.8, 0.2, 1.0]]) * 5
    says = np.tile(belief / belief.sum(axis=1, keepdims=True), (len(LABELERS), 1, 1))
    share, chance = 0.5, np.zeros(len(counts))
    for _ in range(rounds):
        each = np.array([np.log(says[j][:, votes[:, j]]) for j in range(len(LABELERS))]).sum(axis=0)
        odds = each[1] - each[0] + np.log(share / (1 - share))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        share = (1 + (chance * counts).sum()) / (2 + counts.sum())
        for j in range(len(LABELERS)):
            for real, weight in ((1, chance * counts), (0, (1 - chance) * counts)):
                total = np.bincount(votes[:, j], weight, 3) + belief[real]
                says[j][real] = total / total.sum()
    return says, dict(zip(patterns, chance.tolist()))


def span_classifier(groups: Counter, chances: dict[str, float]) -> dict[tuple[str, str], float]:
    """Logistic regression of the verdicts on votes and shape; its chance for each (votes, shape) group."""
    keys = list(groups)
    names = sorted({f for votes, shape in keys for f in _features(votes, shape)})
    place = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(keys), len(names)))
    for row, (votes, shape) in enumerate(keys):
        x[row, [place[f] for f in _features(votes, shape)]] = 1
    y, counts = np.array([chances[v] for v, _ in keys]), np.array([groups[k] for k in keys], float)
    weights = np.zeros(len(names))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - y)) + weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(names))
        weights -= np.linalg.solve(curve, slope)
    return dict(zip(keys, (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))).tolist()))


def _features(votes: str, shape: str) -> list[str]:
    kind, digits, marks = shape.split(":")
    return ["", kind, f"{kind} {digits} digits", f"{kind} {marks} marks",
            *[f"{name} {vote}" for name, vote in zip(LABELERS, votes)]]


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every whole text: doc_id, strict and spans, both arrays of (kind, start, end).

    ``spans`` holds the strict spans and those the classifier adds; positions
    count code points, ends excluded. Null and empty texts have none. Repeated
    rows are reported each; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    fields = ["kind", "start", "end", "strict", "votes", "shape"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_()),
                          ("votes", pa.string()), ("shape", pa.string())])
        for batch in batches:
            found = [[dict(zip(fields, s)) for s in labelled_spans(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))],
                                             ["doc_id", "found"])

    found = materialize(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
            find, f"doc_id {kind}, found array<struct<kind:string,start:long,end:long,strict:boolean,"
                  "votes:string,shape:string>>"), "personal-data")
    rows = (found.select(F.explode("found").alias("s")).filter("s.votes != ''")
            .groupBy("s.votes", "s.shape").count().collect())
    groups = Counter({(r["votes"], r["shape"]): r["count"] for r in rows})
    patterns: Counter = Counter()
    for (votes, _), count in groups.items():
        patterns[votes] += count
    chances = span_classifier(groups, labeler_reliability(patterns)[1]) if groups else {}
    accepted = F.array(*[F.lit(f"{v} {s}") for (v, s), p in sorted(chances.items()) if p >= 0.5]).cast("array<string>")
    plain = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                    s["end"].alias("end")))
    chosen = F.filter("found", lambda s: s["strict"] | F.array_contains(accepted, F.concat_ws(" ", s["votes"], s["shape"])))
    return (found.select("doc_id", F.filter("found", lambda s: s["strict"]).alias("strict"), chosen.alias("found"))
            .select("doc_id", F.transform("strict", lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("strict"),
                    plain.alias("spans")))
