"""Encode texts with the tokenizers library, caching the token ids of each distinct word.

A byte-level tokenizer first splits a text by a fixed pattern and never merges across the splits.
A text can therefore be segmented wherever that pattern is guaranteed to split, and concatenating
the segments' ids gives exactly the ids of the whole text. Other tokenizers receive whole texts.
"""

import json
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from isobeat.llm.kernels.ragged import (
    lengths_to_bounds,
    from_bytes,
    from_lists,
    to_bytes,
    to_lists,
)
from isobeat.llm.kernels.words import iter_text_chunks

CACHE_BYTES = 48 * 2**20
BYTES_PER_CALL = 2**14
ID_LIST_TYPE = pa.list_(pa.int32())
# Byte class flags for finding split points. No Unicode whitespace starts with a SOLID byte.
SOLID, ALPHANUMERIC, PUNCTUATION = 1, 2, 4
BYTE_KINDS = bytes(
    SOLID * (byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3))
    + ALPHANUMERIC * bytes([byte]).isalnum()
    + PUNCTUATION * (byte in b".,;:!?")
    for byte in range(256)
)


class Encoder:
    """A tokenizer with a size-bounded cache of encoded segments."""

    def __init__(self, tokenizer_json: str, special_as_text: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        config = json.loads(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.may_cut = _splits_by_pattern(config)
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.token_bytes = np.ones(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's bounds, without adding special tokens."""
        return next(self.encode_portions([texts]))

    def encode_portions(
        self, chunks: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``encode`` result for each chunk, using one cache lookup for all chunks."""
        split_chunks = [self._split(texts) for texts in chunks]
        dict_encoded = pa.concat_arrays(
            [segments for segments, _ in split_chunks]
        ).dictionary_encode()
        ids_by_segment = self._ids_of(dict_encoded.dictionary)
        start = 0
        for segments, bounds in split_chunks:
            id_lists = ids_by_segment.take(
                dict_encoded.indices[start : start + len(segments)]
            )
            yield id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[
                bounds
            ].astype(np.int64)
            start += len(segments)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return the flattened segments and each text's bounds."""
        data, bounds, is_split = self._find_cuts(texts)
        # A split before a text's last byte would depend on the first byte of the next text.
        is_split[bounds - 1] = False
        is_split[bounds] = True
        split_points = np.flatnonzero(is_split)
        return to_bytes(data, split_points), np.searchsorted(split_points, bounds)

    def _find_cuts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' bytes, bounds and safe split mask, treating the bytes as one text."""
        data, bounds = from_bytes(texts)
        is_split = (
            _mark_safe_splits(data) if self.may_cut else np.zeros(len(data) + 1, bool)
        )
        # Added tokens are extracted before the pattern applies, so texts with one are not split.
        for token in self.added_tokens:
            if token.encode() in data.tobytes():
                for row in np.flatnonzero(
                    pc.match_substring(texts, token).fill_null(False)
                ):
                    is_split[bounds[row] : bounds[row + 1] + 1] = False
        return data, bounds, is_split

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each distinct segment, tokenizing only the cache misses."""
        if self.pieces.nbytes + self.ids.nbytes > CACHE_BYTES:
            self._forget()
        segment_idx = pc.index_in(self.pieces, segments)
        cache_idx = np.full(len(segments), -1)
        cache_idx[segment_idx.drop_null()] = pc.indices_nonzero(segment_idx.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.pieces) + np.arange(len(misses))
        segments = segments.take(misses)
        new_ids = (
            self._tokenize(segments[chunk])
            for chunk in iter_text_chunks(segments, BYTES_PER_CALL)
        )
        self.pieces, self.ids = (
            pa.concat_arrays([self.pieces, segments]),
            pa.concat_arrays([self.ids, *new_ids]),
        )
        return self.ids.take(cache_idx)

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        """Tokenize segments, joining space-prefixed ones to reduce the library's per-text overhead.

        Each character of a token represents one byte, so token lengths locate the segment starts.
        """
        data, bounds, is_split = self._find_cuts(segments)
        has_leading_space = (data[bounds[:-1]] == ord(" ")) & (np.diff(bounds) > 1)
        is_group_start = ~(is_split[bounds] & np.append(has_leading_space, False))
        is_group_start[0] = True
        groups = to_bytes(data, bounds[is_group_start]).to_pylist()
        texts = [group.decode(errors="replace") for group in groups]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids, group_bounds = from_lists(
            pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
        )
        group_idx = np.cumsum(is_group_start) - 1
        token_offsets = lengths_to_bounds(self.token_bytes[ids])
        starts = (
            token_offsets[group_bounds][group_idx]
            + bounds
            - bounds[is_group_start][group_idx]
        )
        return to_lists(ids, np.searchsorted(token_offsets, starts))

    def _forget(self) -> None:
        self.pieces, self.ids = pa.array([], pa.binary()), pa.array([], ID_LIST_TYPE)


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``token_ids`` with the CRC-32 of their little-endian unsigned 32-bit encoding."""
    for batch in batches:
        ids, bounds = from_lists(batch["token_ids"])
        ids = ids.astype("<i4", copy=False)
        crcs = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)], "int64"
        )
        yield batch.drop_columns("token_ids").append_column("ids_crc32", crcs)


def _mark_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, including the end, of where the pattern always splits.

    The byte-level pattern splits before a space that precedes a word, on both sides of a line break
    that precedes a word, and between an ASCII letter or digit and the punctuation that follows it.
    """
    byte_flags = np.frombuffer(data.tobytes().translate(BYTE_KINDS), np.uint8)
    before_word = (byte_flags[1:] & SOLID) != 0
    line_break = before_word & (data[:-1] == ord("\n"))
    word_end = ((byte_flags[:-1] & ALPHANUMERIC) != 0) & (
        (byte_flags[1:] & PUNCTUATION) != 0
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = line_break | (before_word & (data[:-1] == ord(" ")))
    is_split[1:-1] |= line_break | word_end
    return is_split


def _splits_by_pattern(config: dict) -> bool:
    """Check that the tokenizer splits by the byte-level pattern and has a token for every byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = (token["content"].encode() for token in config["added_tokens"])
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            _mark_safe_splits(np.frombuffer(token, np.uint8)).any()
            for token in added_tokens
        )
    )
