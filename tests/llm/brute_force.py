"""Brute-force reference implementations of the operators."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.odd_corpus import lowercase_ascii, split_words

END = ""


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if src not in components or components[src] is not components.get(dst):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def simhash(text, shingle_size=3):
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def overlap(text, items, window_size):
    """Return the word count, matched word positions and sorted IDs of the matching items."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item = tokenize(item_text)
        width = min(window_size, len(item))
        patterns = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in patterns:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


class NgramModel:
    """Interpolated n-gram model, computed directly from its recursive definition."""

    def __init__(self, texts, order, smoothing):
        self.order = order
        self.smoothing = smoothing
        self.counts = Counter()
        for text in texts:
            for ngram in self.grams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.size = sum(self.counts[(token,)] for token in self.vocabulary)

    def grams(self, text):
        tokens = (END, *split_words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.size + len(self.vocabulary) + 1)
        backoff = self.probability(ngram[1:])
        ctx_count = self.counts[ngram[:-1]]
        prior = self.smoothing.strength * ctx_count**self.smoothing.growth
        return (
            (self.counts[ngram] + prior * backoff) / (ctx_count + prior)
            if ctx_count
            else backoff
        )

    def scores(self, text):
        """Return total and known token counts, then unigram and full-model log10 probabilities."""
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            math.fsum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def periodic_runs(words, min_words=6, min_repeats=4):
    """Return (start, length, period) for each run by comparing words at every candidate period."""
    word_to_id = {}
    ids = np.array(
        [word_to_id.setdefault(word, len(word_to_id)) for word in words], np.int32
    )
    min_periods = {}
    for period in range(1, len(ids) // min_repeats + 1):
        matches = np.concatenate([[False], ids[period:] == ids[:-period], [False]])
        starts, stops = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        lengths = stops - starts + period
        for index in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            min_periods.setdefault((int(starts[index]), int(lengths[index])), period)
    runs = [(*span, period) for span, period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped
    )


def summarize_runs(words):
    """Return the run count, most repeated run, its exponent, and run and collapsed-text digests."""
    runs = periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *(
            sha256(text.encode()).hexdigest()
            for text in (serialized, collapse_runs(words, runs))
        ),
    )


def find_edit_neighbours(words):
    """Map each word to the words at edit distance 1 by enumerating every single-character edit."""
    words, alphabet = set(words), set("".join(words))

    def generate_edits(word):
        for position in range(len(word) + 1):
            for letter in ("", *alphabet):
                yield word[:position] + letter + word[position:]
                yield word[:position] + letter + word[position + 1 :]

    return {word: words.intersection(generate_edits(word)) - {word} for word in words}


def find_spelling_variants(counts, min_count_ratio=10):
    """Return (word, canonical form, root, count, neighbour count, form count), sorted by word."""
    neighbours = find_edit_neighbours(counts)
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = (
            best if best and counts[best] >= min_count_ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in sorted(forms.items())
    ]


def compute_subword_buckets(text, bits):
    """Return the hash bucket of every character n-gram of every word."""

    def hash_to_bucket(ngram):
        hash_value = 0
        for character in ngram:
            hash_value = (hash_value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        return hash_value >> (64 - bits)

    padded = [
        f" {word.strip(string.punctuation).lower()} " for word in split_words(text)
    ]
    ngrams = (
        w[i : i + n] for w in padded for n in range(3, 7) for i in range(len(w) - n + 1)
    )
    return list(map(hash_to_bucket, ngrams))


def enumerate_pivotal_outcomes(units, selected=frozenset()):
    """List (selected sizes, probability) outcomes of pivotal sampling over (size, mass) units."""
    (size, mass), *rest = units
    if not rest:
        return [(selected | {size}, mass / size), (selected, 1 - mass / size)]
    (other_size, other_mass), *rest = rest
    total, outcomes = mass + other_mass, []
    max_mass = min(size, total)
    min_mass = max(0, total - other_size)
    win_prob = (mass - min_mass) / (max_mass - min_mass) if max_mass > min_mass else 0
    for winner, loser, prob in (
        (size, other_size, win_prob),
        (other_size, size, 1 - win_prob),
    ):
        if total >= winner:
            branch = enumerate_pivotal_outcomes(
                [(loser, total - winner), *rest], selected | {winner}
            )
        else:
            branch = enumerate_pivotal_outcomes([(winner, total), *rest], selected)
        outcomes += [
            (outcome, prob * conditional_prob) for outcome, conditional_prob in branch
        ]
    return outcomes


def build_chat_windows(roles, token_counts, budget, history_turns):
    """Return each window's turn indices, greedily packing turns or exchanges into the budget."""
    pinned = [0] * (roles[0] == "system")
    units = []
    windows = []
    for turn in range(len(pinned), len(roles)):
        if units and roles[turn] == "assistant" != roles[turn - 1]:
            units[-1].append(turn)
        else:
            units.append([turn])

    def count_tokens(turns):
        return sum(token_counts[turn] for turn in turns)

    capacity = budget - count_tokens(pinned)
    for unit in units:
        if windows and count_tokens(windows[-1] + unit) <= capacity:
            windows[-1] += unit
            continue
        history = list(range(max(len(pinned), unit[0] - history_turns), unit[0]))
        while history and (
            count_tokens(history) > capacity // 2
            or count_tokens(history + unit) > capacity
        ):
            history.pop(0)
        windows.append(history + unit)
    return [pinned + window for window in windows]
