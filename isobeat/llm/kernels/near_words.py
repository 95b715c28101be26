"""Find words at edit distance 1 using the search schemes of Kucherov, Salikhov and Tsur (2016).

A single edit leaves one half of a word unchanged. That half is matched exactly from the middle
outwards, then the search reverses direction and matches the other half with one edit. Only
substitutions and deletions are tried, since an insertion is found as a deletion from the longer word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isobeat.llm.kernels.fm_index import LEFT, RIGHT, WordIndex

SEARCHES_PER_BATCH = 4096
NEIGHBOUR_FIELDS = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best": pa.string(),
        "best_n": pa.int64(),
    }
)


def count_neighbours(shard: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour from this shard's searches.

    Each row adds its ``word`` to the index. If the word's length equals ``length``, the row is
    also a query for an edit at a position in ``[low, high)``.
    """
    key_counts = shard.group_by("key", use_threads=False).aggregate(
        [("word", "count_distinct")]
    )
    shared_keys = key_counts.filter(pc.field("word_count_distinct") > 1)["key"]
    shard = shard.filter(pc.is_in(shard["key"], shared_keys)).sort_by("word")
    if not shard.num_rows:
        return NEIGHBOUR_FIELDS.empty_table()
    dict_encoded = shard["word"].combine_chunks().cast(pa.string()).dictionary_encode()
    words = dict_encoded.dictionary
    word_ids = dict_encoded.indices.to_numpy()
    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = shard["n"].to_numpy()
    frequency_order = np.argsort(-counts, kind="stable")
    frequency_ranks = np.argsort(frequency_order)

    index = WordIndex(words)
    is_query = shard["length"].to_numpy() == index.lengths[word_ids]
    low, high = (shard[name].to_numpy()[is_query] for name in ("low", "high"))
    n_near = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))
    for source_ids, neighbour_ids in find_near_pairs(
        index, word_ids[is_query], low, high
    ):
        np.add.at(n_near, source_ids, 1)
        np.minimum.at(best, source_ids, frequency_ranks[neighbour_ids])
    matched = np.flatnonzero(n_near)
    best = frequency_order[best[matched]]
    return pa.table(
        [words.take(matched), n_near[matched], words.take(best), counts[best]],
        NEIGHBOUR_FIELDS,
    )


def find_near_pairs(
    index: WordIndex, word_ids: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word and neighbour ids for edits in ``[low, high)``, which must lie in one word half.

    Searching every range of every word yields each pair exactly once in each direction.
    """
    sides = np.where(low < index.lengths[word_ids] // 2, LEFT, RIGHT)
    for side in (LEFT, RIGHT):
        queries = np.flatnonzero(sides == side)
        for start in range(0, len(queries), SEARCHES_PER_BATCH):
            batch = queries[start : start + SEARCHES_PER_BATCH]
            source_ids, neighbour_ids = _search(
                index, word_ids[batch], low[batch], high[batch], side
            )
            is_shorter = index.lengths[neighbour_ids] < index.lengths[source_ids]
            yield source_ids, neighbour_ids
            yield neighbour_ids[is_shorter], source_ids[is_shorter]


def _search(
    index: WordIndex, word_ids: np.ndarray, low: np.ndarray, high: np.ndarray, side: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the search scheme that allows one edit in the ``side`` half of each word."""
    starts, text = index.starts[word_ids], index.text
    low, high = starts + low, starts + high
    pivot = starts + index.lengths[word_ids] // 2 - (side == LEFT)
    exact = index.finish(index.begin(pivot - side), -side)
    exact = exact._replace(place=pivot[exact.query])
    edited = []
    while len(exact.query):
        positions, query = exact.place, exact.query
        editable = exact.take((low[query] <= positions) & (positions < high[query]))
        edited.append(index.replace(editable, side))
        # Deleting any character in a run of equal ones gives the same word, so only try the last.
        deletions = editable.take(text[editable.place] != text[editable.place + 1])
        edited.append(deletions._replace(place=deletions.place + side))
        exact = index.extend(exact, side)
        can_still_edit = (
            exact.place >= low[query] if side == LEFT else exact.place < high[query]
        )
        exact = exact.take(can_still_edit & (exact.size > 1))
    matches = index.finish(exact.plus(edited), side)
    return word_ids[matches.query], matches.rank
