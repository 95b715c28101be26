"""Byte-level pre-tokenization: splits texts into words whose boundaries BPE merges never cross.

A word is an English contraction suffix; a run of letters, of digits or of symbols with at most one
leading space; or a run of whitespace, excluding the last character before the next word.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from isobeat.llm.kernels.ragged import from_bytes, concat_ranges, to_bytes
from isobeat.llm.kernels.words import iter_text_chunks

# Contraction suffixes (without the apostrophe) that are split off as separate words.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
UNSEEN, LETTER, DIGIT, SIGN, SPACE = range(5)
EXAMPLE_CHARS = {LETTER: "a", DIGIT: "1", SIGN: "!"}
COUNTS_HELD = 2**20


class WordSplitter:
    """Splits valid UTF-8 texts into words. Each of ``added_tokens`` is always a single word."""

    def __init__(self, added_tokens: Sequence[bytes]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.zeros(0x110000, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() + bytes(128)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words and each text's offsets into it."""
        data, bounds = from_bytes(texts)
        starts, ends = self._find_added(data.tobytes(), bounds)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.concatenate([bounds, starts, ends])] = True

        kinds = self._byte_kinds(data)
        split_mask = is_boundary.copy()
        split_mask[1:-1] |= kinds[1:] != kinds[:-1]
        last_spaces = np.flatnonzero(
            (kinds == SPACE) & split_mask[1:] & ~is_boundary[1:]
        )
        split_mask[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        split_mask[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
        for suffix in CONTRACTIONS:
            positions = apostrophes + 1
            for byte in suffix:
                positions = positions[~is_boundary[positions]]
                positions = positions[data[positions] == byte] + 1
            split_mask[positions - len(suffix)], split_mask[positions] = False, True

        split_mask[concat_ranges(starts + 1, ends - starts - 1)] = False
        word_bounds = np.flatnonzero(split_mask)
        return to_bytes(data, word_bounds), np.searchsorted(word_bounds, bounds)

    def _find_added(self, raw: bytes, bounds: np.ndarray) -> np.ndarray:
        text_spans = pairwise(bounds.tolist()) if self._added.search(raw) else ()
        spans = [
            match.span()
            for span in text_spans
            for match in self._added.finditer(raw, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        kinds = np.frombuffer(bytearray(data).translate(self._ascii_kinds), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        kinds[non_ascii] = self._kinds_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return kinds

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points via ``tokenizers``, as Unicode versions differ. Caches results."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[self._kinds[code_points] == UNSEEN]):
            matches = (
                kind
                for kind, char in EXAMPLE_CHARS.items()
                if len(split(char + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, SPACE)
        return self._kinds[code_points]


def count_words(
    batches: Iterator[pa.RecordBatch], added_tokens: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts ``n`` for each ``word``, pre-aggregated in a bounded buffer."""
    splitter, buffer = WordSplitter(added_tokens), []

    def flush() -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(buffer).group_by("values", use_threads=False)
        buffer.clear()
        return (
            grouped.aggregate([("counts", "sum")])
            .rename_columns(["word", "n"])
            .to_batches()
        )

    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            if sum(map(len, buffer)) > COUNTS_HELD:
                yield from flush()
            words, _ = splitter(batch["text"][chunk])
            buffer.append(pa.RecordBatch.from_struct_array(words.value_counts()))
    if buffer:
        yield from flush()
