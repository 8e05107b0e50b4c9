"""DOM node features for the boosted trees: markup, subtree, ancestor, sibling and page features."""

import numpy as np

from fundloom.llm.dom import CAPTION_KINDS, TAG_KINDS, TOKEN_KINDS, DomForest

CONTENT_CUES = ("article", "main", "named_content")
HEADER_CUES = ("header", "named_header")
BOILERPLATE_CUES = (
    "margin",
    "form",
    *(k for k in TOKEN_KINDS if k not in CONTENT_CUES + HEADER_CUES),
)


def node_features(forest: DomForest) -> np.ndarray:
    """Build the (n_features, n_nodes) feature matrix in time linear in the number of nodes."""
    parent = forest.parents
    root = forest.nearest(forest.has("root"))
    node_chars = np.array([len(text) for text in forest.texts])
    chars = forest.below(node_chars)
    runs = forest.below(forest.has("text"))
    depth = forest.above(np.ones(len(parent)))
    headlines = forest.below(forest.has("headline"))
    landmarks = forest.below(forest.has("article", "main"))
    sentence_counts = np.array(
        [text.count(". ") + text.endswith(".") for text in forest.texts]
    )
    link_density = forest.below(forest.link_chars) / (chars + 1)
    page_share = chars / (chars[root] + 1)
    subtree_features = [
        chars,
        runs,
        chars / (forest.ends - np.arange(len(parent))),
        link_density,
        page_share,
        forest.below(sentence_counts) / (runs + 1),
        forest.below(forest.controls),
        headlines,
        landmarks,
    ]

    is_boilerplate = forest.has(*BOILERPLATE_CUES)
    markup_features = [
        forest.has(name) for name in (*TAG_KINDS, *TOKEN_KINDS, "text", "anchored")
    ]
    log_odds = np.array(
        [(info.least_odds, info.greatest_odds) for info in forest.namings]
    ).reshape(-1, 2)
    markup_features += [is_boilerplate, *log_odds.T]

    # Ignore boilerplate names on wrappers around the whole article, such as "with-sidebar".
    ancestor_features = [
        depth,
        forest.above(is_boilerplate & (headlines == 0) & ~forest.has(*CONTENT_CUES)),
    ]
    ancestor_features += [
        forest.above(forest.has(name))
        for name in ("article", "margin", "named_comment")
    ]
    for has_cue in (
        is_boilerplate,
        forest.has(*CONTENT_CUES),
        forest.has(*HEADER_CUES),
        headlines > 0,
    ):
        ancestor = forest.nearest(has_cue)
        cue_features = (
            depth - depth[ancestor],
            page_share[ancestor],
            link_density[ancestor],
        )
        ancestor_features += [
            np.where(has_cue[ancestor], value, 99) for value in cue_features
        ]
    nearest_boilerplate = forest.nearest(is_boilerplate)
    ancestor_features += [
        value[nearest_boilerplate]
        for value in (*log_odds.T, forest.has("anchored"), headlines, runs)
    ]
    branch = forest.nearest(headlines[parent] > 0)
    ancestor_features += [
        link_density[branch],
        runs[branch],
        chars[branch] / (runs[branch] + 1),
    ]
    is_h1_parent = np.bincount(parent, forest.has("headline"), len(parent)) > 0
    h1_parent_runs = forest.below(is_h1_parent * runs)[root]
    in_h1_parent = forest.above(is_h1_parent) > 0
    ancestor_features += [
        in_h1_parent,
        is_h1_parent[parent[parent]],
        np.where(in_h1_parent, 0, h1_parent_runs),
    ]

    prev_sibling, next_sibling = _sibling_indices(forest)
    sibling_features = [
        np.bincount(parent, minlength=len(parent))[parent],
        np.bincount(parent, forest.has("paragraph"), len(parent))[parent],
        chars / (chars[parent] + 1),
        *(
            np.append(value, -1)[sibling]
            for sibling in (prev_sibling, next_sibling)
            for value in (chars, link_density)
        ),
    ]

    chars_before = np.cumsum(node_chars) - node_chars
    cumulative_headlines = np.cumsum(forest.has("headline"))
    page_features = [
        (chars_before - chars_before[root]) / (chars[root] + 1),
        cumulative_headlines - cumulative_headlines[root],
        headlines[root],
        (landmarks[root] > 0)
        & (landmarks + forest.above(forest.has(*CONTENT_CUES)) == 0),
    ]
    context_features = [
        value[ancestor]
        for ancestor in (parent, parent[parent])
        for value in (link_density, page_share)
    ]
    context_features += [
        forest.has(name)[parent] for name in ("paragraph", "headline", "heading", "box")
    ]
    context_features += _caption_distance_features(forest, runs, headlines)
    return np.array(
        [
            *subtree_features,
            *markup_features,
            *ancestor_features,
            *sibling_features,
            *page_features,
            *context_features,
        ],
        np.float32,
    )


def _caption_distance_features(
    forest: DomForest, runs: np.ndarray, headlines: np.ndarray
) -> list[np.ndarray]:
    """Count the text runs and headings since each node's nearest preceding caption of each kind.

    A caption's scope covers its following siblings and their descendants, up to the next headline.
    """
    by_parent = np.argsort(forest.parents, kind="stable")
    positions = np.arange(len(runs))
    prefix_counts = [
        np.append(0, np.cumsum(forest.has(name))) for name in ("text", "heading")
    ]
    features = []
    last_boundary = np.empty_like(positions)
    for kind in CAPTION_KINDS:
        is_caption = (
            (forest.below(forest.has(f"says_{kind}")) > 0)
            & (runs == 1)
            & (headlines == 0)
        )
        boundaries = np.where((is_caption | (headlines > 0))[by_parent], positions, 0)
        last_boundary[by_parent] = by_parent[np.maximum.accumulate(boundaries)]
        in_scope = is_caption[last_boundary] & (
            forest.parents[last_boundary] == forest.parents
        )
        ancestor = forest.nearest(in_scope)
        start = forest.ends[last_boundary[ancestor]]
        features += [
            np.where(in_scope[ancestor], counts[:-1] - counts[start], 9999)
            for counts in prefix_counts
        ]
    return features


def _sibling_indices(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each node's previous and next sibling, or -1 if there is none."""
    next_sibling = np.where(forest.ends < forest.ends[forest.parents], forest.ends, -1)
    prev_sibling = np.full(len(next_sibling), -1)
    prev_sibling[next_sibling[next_sibling >= 0]] = np.flatnonzero(next_sibling >= 0)
    return prev_sibling, next_sibling
