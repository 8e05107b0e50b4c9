"""Extract the main text of web pages by classifying DOM nodes with boosted trees.

The trees predict the log-odds that each node contains article text. The optimal labelling of a page
is then decoded exactly, under the constraint that a node is kept only if its parent is. A long user
comment is therefore dropped along with its thread.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from fundloom.llm.dom import DomForest
from fundloom.llm.dom_features import BOILERPLATE_CUES, node_features
from fundloom.llm.element_names import NameModel
from fundloom.llm.frames import bounded_sample, hash_uniform
from fundloom.llm.page_layouts import generate_labelled_page
from fundloom.llm.tasks import iter_row_batches, map_rows, apply_text_udf
from fundloom.llm.words import CHUNK_BYTES, sanitize_text
from fundloom.sources.files import cached
from fundloom.sources.tables import create_local_table

_UNKNOWN_LABEL = -1


@dataclass(frozen=True)
class SamplingConfig:
    """Training sample limits: labelled pages, unlabelled pages and nodes per page."""

    labelled_pages: int = 1200
    unlabelled_pages: int = 200
    nodes_per_page: int = 400


@dataclass(frozen=True)
class MainTextExtractor:
    """An element name model, and boosted trees that combine its score with the other features."""

    names: NameModel
    trees: BoostedTrees

    def main_texts(self, htmls: list[str]) -> list[str]:
        """Return the main text blocks of each page, joined by single spaces."""
        forest = DomForest(htmls, self.names)
        keep_mask = decode(forest.parents, self.trees.log_odds(node_features(forest)))
        text_nodes = np.flatnonzero(keep_mask & forest.has("text"))
        nodes_by_page = np.split(
            text_nodes, np.searchsorted(text_nodes, np.flatnonzero(forest.has("root")))
        )[1:]
        return [
            " ".join(forest.texts[node] for node in nodes) for nodes in nodes_by_page
        ]


def fit_extractor(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    sampling: SamplingConfig = SamplingConfig(),
    boosting: BoostingConfig = BoostingConfig(),
) -> MainTextExtractor:
    """Fit both models on labelled pages and on heuristic labels from unambiguous ``pages`` markup.

    In the ``html`` column of ``labelled``, article elements must carry ``dom.LABEL_ATTRIBUTE``.
    It defaults to synthetic pages from ``page_layouts``.
    """
    if labelled is None:
        synthetic_rows = (
            [generate_labelled_page(seed)] for seed in range(sampling.labelled_pages)
        )
        labelled = create_local_table(pages.sparkSession, synthetic_rows, "html string")
    else:
        labelled = bounded_sample(
            labelled, labelled.count(), sampling.labelled_pages, hash_uniform("html")
        )
    unlabelled = bounded_sample(
        pages, pages.count(), sampling.unlabelled_pages, hash_uniform("page_id")
    )
    labelled_html, unlabelled_html = (
        df.select(
            sanitize_text("html").alias("html"), F.lit(df is labelled).alias("marked")
        )
        for df in (labelled, unlabelled)
    )
    n_partitions = pages.sparkSession.sparkContext.defaultParallelism
    with cached(
        labelled_html.union(unlabelled_html).repartition(n_partitions)
    ) as sample:
        name_examples = _build_name_examples(sample, sampling).toArrow()
        name_examples = name_examples.sort_by(
            [("name", "ascending"), ("label", "ascending")]
        )
        name_tokens = [name.split() for name in name_examples["name"].to_pylist()]
        name_model = NameModel.fit(name_tokens, name_examples["label"].to_numpy())
        node_examples = _build_node_examples(sample, name_model, sampling).toArrow()
    node_examples = node_examples.sort_by(
        [("features", "ascending"), ("labels", "ascending")]
    )
    labels = np.frombuffer(b"".join(node_examples["labels"].to_pylist()), np.int8)
    features = np.frombuffer(
        b"".join(node_examples["features"].to_pylist()), np.float32
    )
    features = features.reshape(max(len(labels), 1), -1).T.copy()
    return MainTextExtractor(name_model, fit_trees(features, labels, boosting))


def extract_main_text(pages: DataFrame, extractor: MainTextExtractor) -> DataFrame:
    """Return page_id, url and ``text`` per row: the main blocks in page order, joined by spaces.

    Character references are decoded, and ASCII whitespace is collapsed and trimmed. Null, empty or
    textless HTML gives an empty string. Malformed markup is repaired as a browser would, and there
    is no limit on page size or depth. Ties (log-odds of exactly zero) are dropped. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(extractor.main_texts(htmls.to_pylist()), htmls.type)

    return pages.select(
        "page_id", "url", apply_text_udf("html", extract, "string").alias("text")
    )


def decode(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log-odds while keeping every kept node's parent.

    Parents must precede their children. A root is its own parent and is always kept.
    """
    parents = parents.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if gains[node] > 0:
            gains[parents[node]] += gains[node]
    keep_mask = []
    for node, (parent, gain) in enumerate(zip(parents, gains)):
        keep_mask.append(parent == node or (gain > 0 and keep_mask[parent]))
    return np.array(keep_mask, bool)


def _build_name_examples(sample: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Build (name, label) examples where names matter: under a parent that contains article text."""

    def generate_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for forest, labels, nodes_by_page in _labelled_nodes(rows, None, sampling):
            nodes = np.concatenate(nodes_by_page)
            for node in nodes[labels[forest.parents[nodes]] == 1]:
                yield from (
                    (" ".join(name), labels[node])
                    for name in forest.namings[node].names
                )

    return map_rows(sample, generate_examples, "name string, label byte")


def _build_node_examples(
    sample: DataFrame, name_model: NameModel, sampling: SamplingConfig
) -> DataFrame:
    def generate_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for forest, labels, nodes_by_page in _labelled_nodes(
            rows, name_model, sampling
        ):
            features = node_features(forest).T
            yield from (
                (features[nodes].tobytes(), labels[nodes].tobytes())
                for nodes in nodes_by_page
            )

    return map_rows(sample, generate_examples, "features binary, labels binary")


def _labelled_nodes(
    rows: Iterator[tuple], name_model: NameModel | None, sampling: SamplingConfig
) -> Iterator[tuple[DomForest, np.ndarray, list[np.ndarray]]]:
    """Yield the DOM forest, node labels and per-page sampled node indices for each page batch."""
    for batch in iter_row_batches(rows, CHUNK_BYTES):
        forest = DomForest((page.html for page in batch), name_model)
        roots = np.flatnonzero(forest.has("root"))
        is_annotated = np.repeat(
            [page.marked for page in batch], forest.ends[roots] - roots
        )
        labels = np.where(
            is_annotated, _annotated_labels(forest), _heuristic_labels(forest)
        ).astype(np.int8)
        labelled_indices = np.flatnonzero(labels != _UNKNOWN_LABEL)
        nodes_by_page = np.split(
            labelled_indices, np.searchsorted(labelled_indices, roots[1:])
        )
        yield forest, labels, [
            nodes[:: len(nodes) // sampling.nodes_per_page + 1]
            for nodes in nodes_by_page
        ]


def _annotated_labels(forest: DomForest) -> np.ndarray:
    return (
        forest.below(forest.has("text") & (forest.above(forest.has("labelled")) > 0))
        > 0
    )


def _heuristic_labels(forest: DomForest) -> np.ndarray:
    """Label plain paragraphs of an ``article`` with a headline 1, and ``nav``-like elements 0."""
    parents = forest.parents
    grandparents = forest.parents[forest.parents]
    is_article = forest.has("article") & (forest.below(forest.has("headline")) > 0)
    is_plain_text = forest.has("text") & (
        forest.link_chars + forest.above(forest.has(*BOILERPLATE_CUES)) == 0
    )
    is_content = (
        is_plain_text
        & forest.has("paragraph", "headline")[parents]
        & is_article[grandparents]
    )
    is_boilerplate = forest.above(forest.has("margin")) > 0
    return np.select(
        [forest.below(is_content) > 0, is_boilerplate], [1, 0], _UNKNOWN_LABEL
    )
