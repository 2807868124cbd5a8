"""Find benchmark passages in documents with a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words. A document contains
a window only if it contains the window's rarest word, so that one word is the
whole prefix the join needs: it is looked up for every word of every document,
its position fixes where the window would have to lie, and only there are the
words compared exactly.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrlake.sources.storage import materialize

# Characters of a word, once ASCII letters are in lower case. Naming those a word
# has, letters first, takes a third of the time of excluding all others.
WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# No word holds a space, so this entry closes each document's list of words.
END = " "
WINDOWS_PER_BROADCAST = 50_000


def text_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def item_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Every distinct window of the items: its words and the ids of the items that hold it.

    An item of fewer than ``size`` words, but not none, is one window.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), text_words(F.col("text")).alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    return (words.filter((F.size("words") > 0) & F.col("item").isNotNull())
            .select("item", "words", starts.alias("start"))
            .groupBy(F.slice("words", F.col("start"), size).alias("window"))
            .agg(F.collect_set("item").alias("items")))


def _rarest_words(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word over all documents and that word's place in the window.

    Windows with a word that no document holds cannot occur and are left out.
    """
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    # An inner explode would add a filter that splits every text a second time; the join drops null words.
    counts = (documents.select(F.explode_outer("words").alias("word"))
              .join(F.broadcast(placed.select("word").distinct()), "word")
              .groupBy("word").count())
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest")
    return (placed.join(counts, "word", "left").groupBy("window").agg(rarest, F.first("items").alias("items"))
            .filter("rarest.count > 0")
            .select("rarest.word", "rarest.place", "window", "items"))


def _covered(spans: Column) -> Column:
    """Number of positions inside at least one of the [start, end) spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(spans), start, lambda seen, span: F.struct(
        F.greatest(seen["end"], span["end"]).alias("end"),
        (seen["total"] + F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))).alias("total"),
    ))["total"]


def contained_items(documents: DataFrame, benchmark: DataFrame, size: int = 10,
                    windows_per_broadcast: int = WINDOWS_PER_BROADCAST) -> DataFrame:
    """Per document, how many of its words lie in benchmark windows and which items those belong to.

    Returns doc_id, n_words, n_hit, items (sorted ids) for every document. A
    null or empty text has no words. Repeated rows of one doc_id give one row.
    Items without an id or without words match nothing. Other columns are
    ignored. The windows are broadcast in groups of at most
    ``windows_per_broadcast``, each looked up in all documents.
    """
    texts = documents.select("doc_id", text_words(F.col("text")).alias("words"))
    windows = materialize(item_windows(benchmark, size), "benchmark-windows")
    groups = max(1, math.ceil(windows.count() / windows_per_broadcast))
    found = None
    for group in range(groups):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(groups)) == group)
        hits = _occurrences(texts, materialize(_rarest_words(texts, part), "benchmark-prefixes"))
        found = hits if found is None else found.unionByName(hits)
    return (found.groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
                 F.collect_set("items").alias("items"))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), _covered(F.col("spans")).alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def _occurrences(texts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """One row for the end of each document, which gives its length, and one for each window in it."""
    closing = prefixes.sparkSession.range(1).select(
        F.lit(END).alias("word"), F.lit(0).alias("place"), F.lit(None).cast("array<string>").alias("window"),
        F.lit(None).cast("array<string>").alias("items"))
    first = F.col("at") - F.col("place")
    length = F.size("window")
    same = F.slice("words", F.greatest(first, F.lit(0)) + 1, F.greatest(length, F.lit(0))) == F.col("window")
    fits = (first >= 0) & (first + length <= F.size("words"))
    return (texts.select("doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("at", "word"))
            .join(F.broadcast(prefixes.unionByName(closing)), "word")
            .filter(F.col("window").isNull() | (fits & same))
            .select("doc_id", F.when(F.col("window").isNull(), F.col("at")).alias("n_words"),
                    F.when(F.col("window").isNotNull(),
                           F.struct(first.alias("start"), (first + length).alias("end"))).alias("span"), "items"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents, with all their columns, that hold no window of any benchmark item.

    Each text is judged by itself, also where its doc_id is null or stands for
    several texts.
    """
    key = F.concat_ws(":", "doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    hit = contained_items(documents.select(key.alias("doc_id"), "text"), benchmark, size).filter("n_hit > 0")
    return (documents.select(F.struct("*").alias("document"), key.alias("key"))
            .join(hit.select(F.col("doc_id").alias("key")), "key", "left_anti").select("document.*"))
