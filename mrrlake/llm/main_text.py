"""The main text of web pages, found by gradient-boosted trees over the blocks of each page.

The trees estimate for every block whether its text belongs to the article. The
choices are then made together, from the root down: a block left out takes all
below it along, and within the article parts may be left out but not taken up
again. So an advertisement inside the article goes, and no paragraph of a reader
comment comes back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.llm.page_layouts import labelled_page
from mrrlake.llm.page_tree import PageTrees
from mrrlake.sources.storage import materialize, new_work_dir

TRAINING_PAGES, LAYOUTS = 300, 1200
TREES, DEPTH = 20, 5
# What it costs to begin an article, so that one whole article is preferred to many parts.
BEGIN = 1.0
CHUNK = 1 << 20


class BlockModel:
    """Boosted trees as arrays: one row per tree node, leaves leading to themselves."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, right: np.ndarray,
                 value: np.ndarray, roots: np.ndarray):
        self.feature, self.threshold, self.left, self.right = feature, threshold, left, right
        self.value, self.roots = value, roots

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """For each row of features, how much likelier than not it is main text, as a logarithm."""
        row = np.arange(len(features))
        total = np.zeros(len(features))
        for root in self.roots:
            at = np.full(len(features), root)
            for _ in range(DEPTH):
                at = np.where(features[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 2 * total


def _texts(pieces: list[tuple[int, list[str]]]) -> list[str]:
    return [" ".join("".join(parts).split()) for _, parts in pieces]


def training_blocks(pages: DataFrame, most: int = TRAINING_PAGES) -> DataFrame:
    """Features and label (1: main text) of the blocks of ``LAYOUTS`` made-up pages, or a few more.

    They share the texts of up to ``most`` real pages; of few pages each has more layouts.
    """
    chosen = pages.filter("html is not null").select(F.xxhash64("html").alias("seed"), "html").orderBy("seed").limit(most)
    each = math.ceil(LAYOUTS / max(1, chosen.select("seed").count()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, html in zip(batch.column("seed").to_pylist(), batch.column("html").to_pylist()):
                real, made = PageTrees(), PageTrees()
                real.add(html)
                texts = [text.split() for text in _texts(real.pieces)]
                for i in range(each):
                    made.add(labelled_page(seed + i, texts))
                features = made.features()
                full = features[:, -16] > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(features[full]), pa.list_(pa.float32())),
                     pa.array(np.array(made.main, bool)[full].astype("f8"))], ["features", "label"])

    return chosen.repartition(8).mapInArrow(blocks, "features array<float>, label double")


def fit(pages: DataFrame, most: int = TRAINING_PAGES) -> BlockModel:
    """Train the block model on layouts made of the texts of at most ``most`` pages."""
    spark = pages.sparkSession
    blocks = materialize(training_blocks(pages, most), "page-blocks")
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.4, seed=1)
    model = learner.fit(blocks.select(array_to_vector("features").alias("features"), "label"))
    path = new_work_dir(spark, "page-model")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").toPandas()
    roots = np.flatnonzero(nodes["id"] == 0)
    base = roots[nodes["treeID"]]
    leaf = (nodes["leftChild"] < 0).to_numpy()
    here = np.arange(len(nodes))
    return BlockModel(
        np.array([max(s["featureIndex"], 0) for s in nodes["split"]]),
        np.array([s["leftCategoriesOrThreshold"][0] if len(s["leftCategoriesOrThreshold"]) else 0.0
                  for s in nodes["split"]]),
        np.where(leaf, here, base + nodes["leftChild"]), np.where(leaf, here, base + nodes["rightChild"]),
        nodes["prediction"].to_numpy() * np.array(model.treeWeights)[nodes["treeID"]], roots)


def chosen_blocks(parent: list[int], gains: list[float], start: int, stop: int) -> list[bool]:
    """Which blocks of a page are main text, so that their gains sum up best.

    The article may begin at any block whose parents are all outside of it,
    and a block of it may be left out only with all below it. A page without
    any element is plain text and taken whole.
    """
    size = stop - start
    if size == 1:
        return [True]
    inside, outside = gains[start:stop], [0.0] * size
    for i in range(size - 1, 0, -1):
        up = parent[start + i] - start
        inside[up] += max(inside[i], 0.0)
        outside[up] += max(outside[i], inside[i] - BEGIN)
    taken, ended = [False] * size, [False] * size
    for i in range(size):
        up = parent[start + i] - start
        if i and (ended[up] or taken[up]):
            taken[i] = taken[up] and inside[i] > 0
            ended[i] = not taken[i]
        else:
            taken[i] = inside[i] - BEGIN > outside[i]
    return taken


def page_texts(model: BlockModel, pages: list[str]) -> list[str]:
    """The main text of each page: its blocks in order, joined by one space."""
    trees, bounds = PageTrees(), []
    for html in pages:
        first = len(trees.pieces)
        bounds.append((*trees.add(html), first, len(trees.pieces)))
    own = np.array(trees.text)
    gains = (np.clip(model.log_odds(trees.features()), -4, 4) * np.where(own, 1 + np.log1p(own), 0)).tolist()
    out = []
    for start, stop, first, last in bounds:
        taken = chosen_blocks(trees.parent, gains, start, stop)
        texts = _texts([p for p in trees.pieces[first:last] if taken[p[0] - start]])
        out.append(" ".join(t for t in texts if t))
    return out


def main_texts(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """The article of every whole page: page_id, url and text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, character references decoded, and white
    space inside a block becomes one space. Null, empty and textless pages have
    an empty text. Repeated rows are reported each; other columns are ignored.
    The model learns from layouts made of the texts of up to ``training_pages``
    pages, chosen by a hash.
    """
    if pages.isEmpty():
        return pages.select("page_id", "url", F.lit("").alias("text"))
    shared = pages.sparkSession.sparkContext.broadcast(fit(pages.select("html"), training_pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, chunk, size = [], [], 0
            for html in batch.column("html"):
                chunk.append(html.as_py() or "")
                size += len(chunk[-1])
                if size > CHUNK:
                    texts += page_texts(shared.value, chunk)
                    chunk, size = [], 0
            texts += page_texts(shared.value, chunk) if chunk else []
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
