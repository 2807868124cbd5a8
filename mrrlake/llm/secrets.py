"""Secrets in texts: fixed patterns, and formats learned from the credentials they find.

The credentials that the patterns label are turned into strings of character
classes and merged into one probabilistic automaton per kind: states of the
prefix tree whose continuations do not differ significantly become one. Any
other long token is then reported if an automaton finds its format as likely
as that of the labelled credentials.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrlake.llm.spans import free_of
from mrrlake.sources.storage import materialize

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = r"[A-Za-z0-9+/_=-]{%d,}"
_MIXED = re.compile(r"[0-9][^0-9]*[A-Za-z]|[A-Za-z][^A-Za-z]*[0-9]")
_CLASSES = str.maketrans({c: n for n, chars in {
    "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ", "0": "0123456789",
    "-": "+/_.=-"}.items() for c in chars})
CREDENTIALS_PER_KIND, LONGEST_LEARNT, SHORTEST_JUDGED = 400, 200, 16
END = "$"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of the fixed patterns: leftmost, not overlapping within a kind."""
    out = []
    if "=" in text or ":" in text:
        out += [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        out += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return out + [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]


class FormatAutomaton:
    """A probabilistic automaton over character classes, learned by merging prefix-tree states.

    States at the same depth are merged first, so that each holds as many
    formats as possible before states of different depths are compared. A
    fixed length thus stays fixed, and only lengths that vary become loops.
    """

    def __init__(self, formats: Iterable[str], alpha: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for text in formats:
            state = 0
            for c in text + END:
                self.counts[state][c] = self.counts[state].get(c, 0) + 1
                if c != END:
                    if c not in self.next[state]:
                        self.next[state][c] = len(self.next)
                        self.counts.append({})
                        self.next.append({})
                    state = self.next[state][c]
        self.merged_into = list(range(len(self.next)))
        self.apart: set[tuple[int, int]] = set()
        self._merge_depths()
        self._number(self._merge_across_depths())
        labelled = sorted(self.likelihood(f) for f in set(formats))
        self.least = labelled[len(labelled) // 20] if labelled else 0.0

    def _state(self, number: int) -> int:
        """The state that a state was merged into."""
        while self.merged_into[number] != number:
            self.merged_into[number] = number = self.merged_into[self.merged_into[number]]
        return number

    def _after(self, states: Iterable[int]) -> list[int]:
        return list(dict.fromkeys(self._state(t) for s in states for _, t in sorted(self.next[s].items())))

    def _differ(self, a: int, b: int) -> bool:
        """Whether the states' next characters differ by more than chance allows."""
        n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
        margin = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        return margin < 1 and any(abs(self.counts[a].get(c, 0) / n - self.counts[b].get(c, 0) / m) > margin
                                  for c in self.counts[a].keys() | self.counts[b].keys())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether neither the states nor any two that the same characters lead to differ."""
        origin: dict[tuple[int, int], tuple[int, int] | None] = {(a, b): None}
        open_ = [(a, b)]
        while open_:
            x, y = pair = open_.pop()
            if pair in self.apart or self._differ(x, y):
                while pair:
                    self.apart.add(pair)
                    pair = origin[pair]
                return False
            for c in self.next[x].keys() & self.next[y].keys():
                after = self._state(self.next[x][c]), self._state(self.next[y][c])
                if after[0] != after[1] and after not in origin:
                    origin[after] = pair
                    open_.append(after)
        return True

    def _join(self, into: int, other: int) -> None:
        """Merge two states, and then those that the same characters lead to."""
        pairs = [(into, other)]
        while pairs:
            x, y = map(self._state, pairs.pop())
            if x == y:
                continue
            self.merged_into[y] = x
            for c, n in self.counts[y].items():
                self.counts[x][c] = self.counts[x].get(c, 0) + n
            for c, child in self.next[y].items():
                if c in self.next[x]:
                    pairs.append((self.next[x][c], child))
                else:
                    self.next[x][c] = child

    def _merge_depths(self) -> None:
        layer = [0]
        while layer:
            kept: list[int] = []
            for state in sorted(self._after(layer), key=lambda s: -sum(self.counts[s].values())):
                same = next((k for k in kept if self._compatible(k, state)), None)
                if same is None:
                    kept.append(state)
                else:
                    self._join(same, state)
            layer = kept

    def _merge_across_depths(self) -> list[int]:
        """Merge each state next to settled ones into the first it is compatible with, or settle it."""
        kept = [0]
        while open_ := [s for s in self._after(kept) if s not in set(kept)]:
            same = next((k for k in kept if self._compatible(k, open_[0])), None)
            if same is None:
                kept.append(open_[0])
            else:
                self._join(same, open_[0])
                kept = list(dict.fromkeys(map(self._state, kept)))
        return kept

    def _number(self, kept: list[int]) -> None:
        """Keep only what scoring needs: per state and character, the log-probability and the next state."""
        number = {s: i for i, s in enumerate(kept)}
        self.steps = [{c: (math.log(n / sum(self.counts[s].values())),
                           number[self._state(self.next[s][c])] if c != END else 0)
                       for c, n in self.counts[s].items()} for s in kept]
        del self.counts, self.next, self.merged_into, self.apart

    def likelihood(self, text: str) -> float:
        """Mean log-probability per character of a format, its end included; minus infinity if it cannot occur."""
        state, total = 0, 0.0
        for c in text + END:
            if c not in self.steps[state]:
                return -math.inf
            step, state = self.steps[state][c]
            total += step
        return total / (len(text) + 1)

    def accepts(self, text: str) -> bool:
        """Whether a format is as likely as all but the least likely twentieth of the labelled ones."""
        return -math.inf < self.likelihood(text) >= self.least


def secrets(documents: DataFrame, credentials_per_kind: int = CREDENTIALS_PER_KIND,
            longest_learnt: int = LONGEST_LEARNT, shortest_judged: int = SHORTEST_JUDGED) -> DataFrame:
    """Secrets of every whole text: doc_id, strict and spans, both arrays of (kind, start, end).

    ``strict`` are the fixed patterns' spans, ``spans`` also those added
    because of their format; an added span has the kind of the automaton that
    found it likeliest. Each automaton learns from up to
    ``credentials_per_kind`` different formats of up to ``longest_learnt``
    characters, taken by hash from all of the corpus. Tokens without a pattern
    are judged from ``shortest_judged`` characters on, as shorter ones look
    like words and numbers; patterns find credentials of any length. Positions count code points, ends excluded. Null and empty
    texts have none. Repeated rows are reported each; other columns are ignored.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("format", pa.string())])
    plain = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    names = [f.name for f in span]
    token = re.compile(_TOKEN % shortest_judged)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py()
                strict = pattern_spans(text)
                free = free_of([s[:3] for s in strict])
                loose = [(None, *m.span(), m[0]) for m in token.finditer(text)
                         if _MIXED.search(m[0]) and free(*m.span())]
                rows.append([dict(zip(names, (k, a, b, t.translate(_CLASSES)))) for k, a, b, t in strict + loose])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))],
                                             ["doc_id", "found"])

    found = materialize(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        find, f"doc_id {key}, found array<struct<kind:string,start:long,end:long,format:string>>"), "secrets")
    formats = (found.select(F.explode("found").alias("s")).filter(F.col("s.kind").isNotNull() & (F.length("s.format") <= longest_learnt))
               .select("s.kind", "s.format").distinct())
    first = Window.partitionBy("kind").orderBy(F.xxhash64("format"), "format")
    labelled = (formats.withColumn("place", F.row_number().over(first))
                .filter(F.col("place") <= credentials_per_kind).orderBy("kind", "place").collect())
    automata = {k: FormatAutomaton([r["format"] for r in labelled if r["kind"] == k])
                for k in KINDS if any(r["kind"] == k for r in labelled)}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, spans = [], []
            for row in batch.column("found").to_pylist():
                sure = [s for s in row if s["kind"]]
                added = []
                for s in row:
                    if not s["kind"]:
                        likely = [(a.likelihood(s["format"]), k) for k, a in automata.items() if a.accepts(s["format"])]
                        added += [s | {"kind": max(likely)[1]}] if likely else []
                strict.append([{n: s[n] for n in names[:3]} for s in sure])
                spans.append([{n: s[n] for n in names[:3]} for s in sure + added])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(strict, plain), pa.array(spans, plain)],
                                             ["doc_id", "strict", "spans"])

    kind = "array<struct<kind:string,start:long,end:long>>"
    return found.mapInArrow(judge, f"doc_id {key}, strict {kind}, spans {kind}")
