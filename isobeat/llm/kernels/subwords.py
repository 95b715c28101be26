"""A classifier that averages subword vectors and feeds them to a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), with
the hashed character n-grams of Bojanowski et al. (2017). Averaging and the output layer are both
linear, so the layer is applied to the vectors first: scores and gradients are the same, and only
one scalar per subword has to be averaged.
"""

import json
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isobeat.llm.kernels.ragged import (
    lengths_to_bounds,
    from_bytes,
    list_sums,
    concat_ranges,
)
from isobeat.llm.kernels.words import split_words, iter_text_chunks

GRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Zero vectors added to every bag, so that one unusual n-gram cannot dominate a very short text.
PADDING = 256
# A bag holds thousands of subwords. This scale factor keeps the vectors near one during training.
VECTOR_UNIT = 1000.0
# Critical value of the G-test for independence of an n-gram and the label, at p = 0.001.
G_TEST_THRESHOLD = 10.83
SHINGLE_WORDS = 5
NEAR_DUPLICATE_THRESHOLD = 0.8
TRAINING_CHUNK_BYTES = 2**17
SCORING_CHUNK_BYTES = 2**19


class SubwordBags:
    """Subword bags for a batch of texts, stored as text-to-word and word-to-n-gram mappings."""

    def __init__(self, texts: pa.Array):
        words, self.bounds = split_words(texts)
        encoded = words.dictionary_encode()
        self.words = encoded.indices.to_numpy()
        self.grams, self.gram_bounds = _hash_grams(encoded.dictionary)
        self.sizes = list_sums(
            np.diff(self.gram_bounds)[self.words], self.bounds, np.int64
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's padded bag of subwords."""
        word_values = list_sums(bucket_values[self.grams], self.gram_bounds)
        return list_sums(word_values[self.words], self.bounds) / (self.sizes + PADDING)

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse matrix form of ``average``: text index, bucket, relative frequency."""
        gram_idx = concat_ranges(
            self.gram_bounds[self.words], np.diff(self.gram_bounds)[self.words]
        )
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        keys, counts = np.unique(
            rows << BUCKET_BITS | self.grams[gram_idx], return_counts=True
        )
        rows = keys >> BUCKET_BITS
        return rows, keys & (2**BUCKET_BITS - 1), counts / (self.sizes[rows] + PADDING)


def near_duplicate_weights(texts: pa.Array, blocking_keys: np.ndarray) -> np.ndarray:
    """Return sample weights that sum to 1 per near-duplicate group; other texts get weight 1.

    Texts with the same blocking key are compared with the first of them. Without this weighting,
    the model would memorise every word of a heavily duplicated text.
    """

    def get_shingles(row: int) -> set[tuple]:
        words = texts[row].as_py().lower().split()
        starts = range(max(len(words) - SHINGLE_WORDS + 1, 1))
        return {tuple(words[start : start + SHINGLE_WORDS]) for start in starts}

    def is_near_duplicate(left: set, right: set) -> bool:
        return len(left & right) >= NEAR_DUPLICATE_THRESHOLD * len(left | right)

    weights = np.ones(len(blocking_keys))
    order = np.argsort(blocking_keys, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(blocking_keys[order])) + 1):
        if len(rows) > 1:
            first_shingles = get_shingles(rows[0])
            duplicates = [
                row
                for row in rows
                if is_near_duplicate(first_shingles, get_shingles(row))
            ]
            weights[duplicates] = 1 / len(duplicates)
    return weights


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    row_weights: np.ndarray,
    dimensions: int,
    steps: int,
    penalty: float,
    seed: int,
) -> dict[str, np.ndarray]:
    """Jointly train the vectors and output layer with Adam on the sample's weighted cross-entropy.

    Only n-grams associated with the label get a vector; the others keep the zero vector. A penalty
    on each vector's norm prunes uninformative ones. Without this feature selection and
    regularisation, the model would overfit to rare words instead of learning the offensive ones.
    """
    subwords = _select_informative_subwords(texts, labels, row_weights)
    rows, columns, frequencies = _share_matrix(texts, subwords)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (len(subwords), dimensions))
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.log(np.bincount(labels, row_weights, 2) + [1, 0.1])
    optimizer = _Adam(vectors, output, bias)
    signs = np.array([-1.0, 1.0])
    for step in range(steps):
        direction = output @ signs
        margins = np.bincount(
            rows, frequencies * (vectors @ direction)[columns], len(labels)
        )
        errors = row_weights * (_softmax_of_margin(margins + bias @ signs) - labels)
        subword_grads = np.bincount(columns, frequencies * errors[rows], len(subwords))
        norms = np.sqrt(np.square(vectors).sum(axis=1, keepdims=True) + 1e-6)
        optimizer.step(
            0.02 * (1 - step / steps),
            np.outer(subword_grads, direction) + penalty * (vectors / norms + vectors),
            np.outer(subword_grads @ vectors, signs) + penalty * output,
            errors.sum() * signs,
        )
    return {
        "subwords": subwords,
        "vectors": vectors * VECTOR_UNIT,
        "output": output,
        "bias": bias,
    }


def weights_to_json(weights: dict[str, np.ndarray]) -> str:
    """Serialise trained weights to JSON."""
    return json.dumps({name: values.tolist() for name, values in weights.items()})


def weights_from_json(text: str) -> dict[str, np.ndarray]:
    """Deserialise weights written by ``weights_to_json``."""
    weights = {name: np.array(values) for name, values in json.loads(text).items()}
    vectors = weights["vectors"].reshape(-1, len(weights["output"]))
    return weights | {
        "subwords": weights["subwords"].astype(np.int64),
        "vectors": vectors,
    }


class Scorer:
    """Predicts each text's probability of class 1 from trained weights."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.bias = np.diff(weights["bias"])[0]
        self.margins = np.zeros(2**BUCKET_BITS, np.float32)
        self.margins[weights["subwords"]] = np.diff(
            weights["vectors"] @ weights["output"]
        )[:, 0]

    def __call__(self, texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for chunk in iter_text_chunks(texts, SCORING_CHUNK_BYTES):
            margins[chunk] = SubwordBags(texts[chunk]).average(self.margins)
        return pa.array(_softmax_of_margin(margins + self.bias))


class _Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, *parameters: np.ndarray):
        self.state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        self.steps += 1
        learning_rate *= np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for (param, first_moment, second_moment), gradient in zip(
            self.state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _softmax_of_margin(margins: np.ndarray) -> np.ndarray:
    """Return the two-class softmax probability of class 1, given the difference of the logits."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _iter_chunk_shares(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for chunk in iter_text_chunks(texts, TRAINING_CHUNK_BYTES):
        rows, buckets, frequencies = SubwordBags(texts[chunk]).shares()
        yield rows + chunk.start, buckets, frequencies


def _select_informative_subwords(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the buckets whose presence is significantly associated with the label, by a G-test."""
    doc_counts = np.zeros(2 * 2**BUCKET_BITS, np.float32)
    for rows, buckets, _ in _iter_chunk_shares(texts):
        np.add.at(
            doc_counts, 2 * buckets + labels[rows], weights[rows].astype(np.float32)
        )
    doc_counts = doc_counts.reshape(-1, 2)
    seen_buckets = np.flatnonzero(doc_counts.any(axis=1))
    class_sizes = np.bincount(labels, weights, 2)
    statistic = np.zeros(len(seen_buckets))
    for observed in (
        doc_counts[seen_buckets],
        np.maximum(class_sizes - doc_counts[seen_buckets], 0),
    ):
        expected = np.outer(observed.sum(axis=1), class_sizes / max(weights.sum(), 1))
        ratio = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        statistic += 2 * (observed * np.log(ratio)).sum(axis=1)
    return seen_buckets[statistic > G_TEST_THRESHOLD]


def _share_matrix(texts: pa.Array, subwords: np.ndarray) -> list[np.ndarray]:
    """Return the rows, columns and values of the sparse matrix of texts by selected subwords."""
    bucket_to_column = np.full(2**BUCKET_BITS, -1, np.int32)
    bucket_to_column[subwords] = np.arange(len(subwords))
    parts = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
    for rows, buckets, frequencies in _iter_chunk_shares(texts):
        columns = bucket_to_column[buckets]
        is_selected = columns >= 0
        values = (frequencies[is_selected] * VECTOR_UNIT).astype(np.float32)
        parts.append((rows[is_selected].astype(np.int32), columns[is_selected], values))
    return [np.concatenate(part) for part in zip(*parts, strict=True)]


def _hash_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams into buckets, padding it with a space at either end."""
    trimmed = pc.ascii_trim(words.view(pa.string()), string.punctuation)
    padded_bytes, _ = from_bytes(pc.binary_join_element_wise(" ", trimmed, " ", ""))
    text = padded_bytes.tobytes().decode(errors="replace").lower()
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    bounds = np.append(0, np.flatnonzero(characters == ord(" "))[1::2] + 1)
    lengths = np.diff(bounds)
    chars_remaining = np.repeat(bounds[1:], lengths) - np.arange(len(characters))

    hashes = np.zeros(len(characters), np.uint64)
    grams = np.empty((len(characters), len(GRAM_LENGTHS)), np.int32)
    for length in range(1, max(GRAM_LENGTHS) + 1):
        last_chars = characters[length - 1 :]
        hashes[: len(last_chars)] += last_chars
        hashes *= MULTIPLIER
        if length in GRAM_LENGTHS:
            grams[:, GRAM_LENGTHS.index(length)] = hashes >> (64 - BUCKET_BITS)
    counts = sum(np.maximum(lengths - length + 1, 0) for length in GRAM_LENGTHS)
    return grams[chars_remaining[:, None] >= GRAM_LENGTHS], lengths_to_bounds(counts)
