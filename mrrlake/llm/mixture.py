"""Mix sources to target weights by systematic sampling.

Each document of a source is expected the same number of times. Laid end to
end in a fixed order, these expectations form a line that starts at a random
offset, and a document is taken once for every whole number its stretch
crosses. Within a block of the order documents are sorted by size, which
keeps the words taken close to the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrlake.sources.storage import materialize

DOCUMENTS_PER_BLOCK = 10_000


def text_size(text: Column) -> Column:
    """Number of words between spaces and ASCII control blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Words each source should give, from one row of ``source`` and ``source_size`` per source.

    Sources in code point order, null last, take the weights in turn and share
    the total of all sizes. No target exceeds ``most`` times its source's
    size; what is over goes to the others by weight. The level (words per unit
    of weight) at which this comes out even is found from running sums over
    the sources in the order in which they reach their limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 1,
                documents_per_block: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``document`` (a struct of all its columns),
    size, source_size, target and copies. Null and empty texts have size 0 and
    may be taken, adding nothing; a source without words is not taken. Repeated
    rows count as documents of their own. Equal seeds and rows give equal
    mixes. Sources are numbered in blocks of about ``documents_per_block``
    rows, so no task holds a whole source.
    """
    blocks = max(1, math.ceil(documents.count() / documents_per_block))
    sized = documents.select(
        F.struct("*").alias("document"), F.col("source"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), text_size(F.col("text")).alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    counts = materialize(sized.groupBy("key", "source", "block")
                         .agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")), "source-blocks")
    targets = source_targets(counts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = materialize(counts.select("key", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
                         .join(targets, "key"), "source-targets")
    in_block = Window.partitionBy("key", "block").orderBy("size", "document.doc_id")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    end = F.col("before") + F.col("place")
    crossed = F.floor(offset + share * end) - F.floor(offset + share * (end - 1))
    return (sized.withColumn("place", F.row_number().over(in_block)).join(placed, ["key", "block"])
            .select("document", "size", "source_size", "target", crossed.cast("long").alias("copies")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    taken = mix_sources(documents, **options).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
