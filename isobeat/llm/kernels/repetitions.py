"""Find periodic runs (tandem repeats) in grammar-compressed texts.

A run crosses the split point between the two halves of the lowest rule that derives all of it.
Each rule is therefore searched once, however often it is used, and its matches are copied to all
of its occurrences. The search is limited to the rule's own words, so a match may be a fragment of
a longer run; the fragments are merged afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isobeat.llm.kernels.grammar import Grammar, dense_ids
from isobeat.llm.kernels.ragged import (
    lengths_to_bounds,
    common_prefix_lengths,
    iter_chunks,
    concat_ranges,
    to_lists,
)
from isobeat.llm.kernels.words import split_words, iter_text_chunks

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
RULE_WORDS_AT_ONCE = 2**20


@dataclass(frozen=True)
class RunRules:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 4:
            raise ValueError("the search needs runs of at least four repeats")


def describe_texts(texts: pa.Array, rules: RunRules) -> pa.StructArray:
    """Return each text's ``n_words``, ``runs`` and ``collapsed`` form with repeats removed."""
    return pa.concat_arrays(
        [_describe_chunk(texts[chunk], rules) for chunk in iter_text_chunks(texts)]
    )


def find_runs(words: np.ndarray, bounds: np.ndarray, rules: RunRules) -> np.ndarray:
    """Return the start, end and period of every run in the word ids, sorted by start and period."""
    grammar = Grammar(words, bounds)
    splits, before, after = grammar.examples()
    matches = [
        np.zeros((4, 0), np.int64),
        *_find_crossing_runs(words, splits, before, after, rules),
    ]
    reverse_matches = _find_crossing_runs(
        words[::-1], len(words) - splits, after, before, rules
    )
    matches += [
        (rule, right_len, left_len, period)
        for rule, left_len, right_len, period in reverse_matches
    ]
    rule, left_len, right_len, period = np.concatenate(matches, axis=1)
    match_idx, split = grammar.uses(rule)
    return _merge_runs(
        split - left_len[match_idx], split + right_len[match_idx], period[match_idx]
    )


def _describe_chunk(texts: pa.Array, rules: RunRules) -> pa.StructArray:
    words, bounds = split_words(texts, fold=False)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
    start, end, period = find_runs(
        dense_ids(text_idx << 32 | dense_ids(words)), bounds, rules
    )

    coverage_deltas = np.bincount(start + period, minlength=len(words) + 1)
    coverage_deltas -= np.bincount(end, minlength=len(words) + 1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    collapsed_words = to_lists(
        words.filter(keep_mask).view(pa.string()), lengths_to_bounds(keep_mask)[bounds]
    )
    runs = pa.StructArray.from_arrays(
        [start - bounds[text_idx[start]], end - start, period],
        ["start", "length", "period"],
    )
    runs_per_text = to_lists(runs, np.searchsorted(start, bounds))
    return pa.StructArray.from_arrays(
        [np.diff(bounds), runs_per_text, pc.binary_join(collapsed_words, " ")],
        ["n_words", "runs", "collapsed"],
    )


def _find_crossing_runs(
    words: np.ndarray,
    splits: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    rules: RunRules,
) -> Iterator[np.ndarray]:
    """Yield the runs that extend at least two periods past their rule's split point.

    The rows are the rule, the word counts left and right of the split, and the period.

    A run of four periods has at least two on one side of the split. Prefix hashes filter out most
    candidate periods, and the rest are verified word by word, shortest first. A longer period that
    repeats within the matched span cannot be minimal, so only a few candidates are ever verified.
    """
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(words), HASH_BASE)))
    prefix_hashes = np.append(
        np.uint64(0), np.cumsum(words.astype(np.uint64) * powers[:-1])
    )
    sizes = before + after
    max_periods = np.minimum(after // 2, sizes // rules.min_repeats) * (
        sizes >= rules.min_words
    )
    for chunk in iter_chunks(lengths_to_bounds(sizes), RULE_WORDS_AT_ONCE):
        rule = np.repeat(np.arange(chunk.start, chunk.stop), max_periods[chunk])
        period = concat_ranges(np.ones_like(max_periods[chunk]), max_periods[chunk])
        first, middle, last = (
            prefix_hashes[splits[rule] + repeats * period] for repeats in range(3)
        )
        is_candidate = (middle - first) * powers[period] == last - middle
        while is_candidate.any():
            rule, period = rule[is_candidate], period[is_candidate]
            is_shortest = np.append(True, rule[1:] != rule[:-1])
            active_rule = rule[is_shortest]
            min_period = period[is_shortest]
            split = splits[active_rule]
            reverse_split = len(words) - splits[active_rule]
            right_len = min_period + common_prefix_lengths(
                words, split, split + min_period, after[active_rule] - min_period
            )
            left_len = common_prefix_lengths(
                words[::-1],
                reverse_split,
                reverse_split - min_period,
                before[active_rule],
            )
            is_long_enough = left_len + right_len >= np.maximum(
                rules.min_words, rules.min_repeats * min_period
            )
            yield np.stack([active_rule, left_len, right_len, min_period])[
                :, is_long_enough & (right_len >= 2 * min_period)
            ]
            is_candidate = ~is_shortest & (
                2 * period > right_len[np.cumsum(is_shortest) - 1]
            )


def _merge_runs(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Merge run fragments that have the same period and overlap by at least one period."""
    start, end, period = np.stack([start, end, period])[:, np.lexsort([start, period])]
    period_offset = period * end.max(initial=0)
    prev_max_end = np.append(0, np.maximum.accumulate(period_offset + end))[:-1]
    group_starts = np.flatnonzero(period_offset + start + period > prev_max_end)
    start = start[group_starts]
    end = np.maximum.reduceat(end, group_starts)
    period = period[group_starts]
    return np.stack([start, end, period])[:, np.lexsort([period, start])]
