"""Reference BM25 implementation and a generator of texts with Zipf-distributed words."""

import numpy as np

from tests.llm.corpus import split_words


def generate_zipf_texts(count: int, min_words: int, max_words: int) -> list[str]:
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(1, 5001)
    vocabulary = np.array(
        ["".join(chr(97 + int(d)) for d in str(n)) for n in range(len(weights))]
    )
    sizes = rng.integers(min_words, max_words, count)
    return [
        " ".join(rng.choice(vocabulary, size, p=weights / weights.sum()))
        for size in sizes
    ]


def reference_bm25_scores(texts: list[str | None]) -> np.ndarray:
    """Return the pairwise BM25 score matrix.

    Row ``i`` scores every other text, using the distinct words of text ``i`` as the query.
    """
    vocabulary = sorted({word for text in texts for word in split_words(text)})
    word_index = {w: i for i, w in enumerate(vocabulary)}
    term_freqs = np.zeros((len(texts), len(vocabulary)))
    for row, text in zip(term_freqs, texts):
        np.add.at(row, [word_index[word] for word in split_words(text)], 1)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    doc_lengths = term_freqs.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean()))
    )
    return (term_freqs > 0) @ weights.T * (1 - np.eye(len(texts)))
