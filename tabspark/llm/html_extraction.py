"""The main text of web pages, chosen by boosted trees over the nodes of their markup.

Trees learn from a bounded sample of pages whose markup names the main text which nodes hold
some of it.  To read other layouts too, they see each sampled node in several views: without
its names, with the measures of other nodes, and, if it stands around the main text, as if
it stood inside.  So names decide where there are any, and measures where there are none.

A node that holds main text lies in nodes that hold it too.  So the nodes of a page are
decided together: of all choices that agree with this, the likeliest is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm import dom
from tabspark.llm.staging import Staged

#: Pages that the trees learn from, at most.
MOST_TRAINING_PAGES = 400
#: Pages are read together up to this many characters; a longer one is read alone, whole.
BATCH_CHARS = 2_000_000
TREES, DEPTH = 12, 4


@dataclass
class Trees:
    """Boosted trees as arrays: the feature, threshold and children of each node, or its value."""

    roots: np.ndarray
    weights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, here = np.zeros(len(rows)), np.arange(len(rows))
        for root, weight in zip(self.roots, self.weights):
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = np.where(rows[here, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += weight * self.value[at]
        return 2 * total


def by_names(rows: np.ndarray) -> np.ndarray:
    """Log-odds without a model: text counts as main text unless it is named otherwise."""
    return np.where(rows[:, dom.FEATURES.index("within_other")] > 0, -1.0, 1.0)


def read_pages(pages: pa.Array) -> Iterator[tuple[int, int, dom.Nodes]]:
    """(first page, number of pages, their nodes) for runs of whole pages."""
    nodes, first, size = dom.Nodes(), 0, 0
    for number, html in enumerate(pages):
        html = html.as_py() or ""
        if size and size + len(html) > BATCH_CHARS:
            yield first, number - first, nodes
            nodes, first, size = dom.Nodes(), number, 0
        dom.read_page(nodes, number - first, html)
        size += len(html)
    if len(pages) > first:
        yield first, len(pages) - first, nodes


def training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and labels of nodes with text, each in several views."""
    within_other, within_main = (dom.FEATURES.index(x) for x in ("within_other", "within_main"))
    rng = np.random.default_rng(0)
    for batch in batches:
        for _, _, nodes in read_pages(batch["html"]):
            rows, label = dom.features(nodes), dom.main_text_below(nodes)
            some = rows[:, 1] > 0
            rows, label = rows[some], label[some]
            bare = rows.copy()
            bare[:, dom.NAMING] = 0
            inside = rows[rows[:, within_other] > 0]
            inside[:, within_main] = 1
            named, known = np.concatenate([rows, inside]), np.concatenate([label, np.zeros(len(inside), bool)])
            reshaped = rng.permuted(named, axis=0)
            reshaped[:, dom.NAMING] = named[:, dom.NAMING]
            labels = np.concatenate([label, known, known]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(np.concatenate([bare, named, reshaped])), pa.list_(pa.float64())), pa.array(labels)], ["features", "label"])


def train(pages: DataFrame) -> Trees | None:
    """Trees fitted on pages with an article or main element; None if there are no such pages."""
    spark = pages.sparkSession
    staged = Staged(spark, "html-extraction")
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    order = F.xxhash64("html")
    chosen = marked.select(order.alias("_order")).distinct().orderBy("_order").limit(MOST_TRAINING_PAGES)
    sample = marked.withColumn("_order", order).join(F.broadcast(chosen), "_order", "left_semi").dropDuplicates(["_order"])
    rows = staged.write(sample.select("html").mapInArrow(training_rows, "features array<double>, label double"), "rows")
    if rows.isEmpty():
        return None
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.5, seed=1).fit(
        rows.select(array_to_vector("features").alias("features"), "label"))
    path = f"{staged.root}/trees"
    fitted.write().save(path)
    # The saved model is a table of tree nodes.
    saved = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    place = {(row.treeID, row.id): at for at, row in enumerate(saved)}
    inner = [row.leftChild >= 0 for row in saved]
    return Trees(
        roots=np.array([place[tree, 0] for tree in range(len(fitted.treeWeights))]), weights=np.array(fitted.treeWeights),
        feature=np.array([row.split.featureIndex if split else 0 for row, split in zip(saved, inner)]),
        threshold=np.array([row.split.leftCategoriesOrThreshold[0] if split else 0.0 for row, split in zip(saved, inner)]),
        left=np.array([place[row.treeID, row.leftChild] if split else at for at, (row, split) in enumerate(zip(saved, inner))]),
        right=np.array([place[row.treeID, row.rightChild] if split else at for at, (row, split) in enumerate(zip(saved, inner))]),
        value=np.array([row.prediction for row in saved]))


def consistent(nodes: dom.Nodes, odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which each chosen node's parent is chosen as well."""
    parent, depth = np.array(nodes.parent), np.array(nodes.depth)
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    gain = odds.copy()
    for level in reversed(levels[1:]):
        np.add.at(gain, parent[level], np.maximum(gain[level], 0))
    chosen = gain > 0
    for level in levels[1:]:
        chosen[level] &= chosen[parent[level]]
    return chosen


def extract_text(pages: DataFrame, trees: Trees | None) -> DataFrame:
    """Add ``text``, the main text of the column ``html``, and ``n_chars``, its length.

    Character references are decoded, white space within a block becomes one blank, and blocks are joined by line
    breaks.  A null or empty page has an empty text.  Repeated pages come back as often as they came, and columns
    ``text`` and ``n_chars`` of ``pages`` are replaced.  Without ``trees`` all text counts that isn't named otherwise.
    """
    rest = pages.drop("html", "text", "n_chars")
    names = rest.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for _, number, nodes in read_pages(batch["html"]):
                rows = dom.features(nodes)
                odds = trees.log_odds(rows) if trees else by_names(rows)
                chosen = consistent(nodes, np.where(rows[:, 1] > 0, odds, 0))
                blocks: list[list[str]] = [[] for _ in range(number)]
                for at in np.flatnonzero(chosen).tolist():
                    if nodes.text[at]:
                        blocks[nodes.page[at]].append(nodes.text[at])
                texts += ["\n".join(x) for x in blocks]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(texts, pa.string())], [*names, "text"])

    schema = rest.schema.add("text", "string")
    return pages.select(*names, "html").mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, train(pages))
