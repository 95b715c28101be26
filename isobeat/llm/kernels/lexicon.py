"""Self-contained lexicon file for encoding and decoding: transducer, merges and token bytes."""

import json
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isobeat.llm.kernels.byte_words import WordSplitter
from isobeat.llm.kernels.merges import Merges, pair_keys
from isobeat.llm.kernels.ragged import (
    lengths_to_bounds,
    from_bytes,
    iter_chunks,
    to_bytes,
    to_lists,
)
from isobeat.llm.kernels.transducer import Transducer
from isobeat.llm.kernels.words import iter_text_chunks

ENCODING_CHUNK_BYTES = 2**21
DECODING_CHUNK_IDS = 2**19
# Bytes that a byte-level vocabulary maps to their own code points. The rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, plus the ids of added tokens, which are never split."""

    token_bytes: np.ndarray
    token_bounds: np.ndarray
    added_ids: np.ndarray

    def spell(self, ids: np.ndarray) -> pa.Array:
        """Return the bytes of each token id, or empty bytes for an unknown id."""
        vocab_size = len(self.token_bounds) - 1
        tokens = to_bytes(
            self.token_bytes, np.append(self.token_bounds, self.token_bounds[-1])
        )
        return tokens.take(np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size))

    @property
    def added(self) -> pa.Array:
        """The bytes of the added tokens."""
        return self.spell(self.added_ids)


def parse_tokenizer(tokenizer_json: str) -> tuple[Vocabulary, Merges]:
    """Parse a Hugging Face ``tokenizers`` JSON definition, which must be plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    _require_plain_bpe(config)
    vocabulary = config["model"]["vocab"]
    raw_merges = config["model"]["merges"]
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(non_printable, start=0x100)
    )
    byte_ids = np.array(
        [vocabulary[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)]
    )

    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    base_tokens = (
        (token_id, token)
        for token, token_id in vocabulary.items()
        if token_id not in added_tokens
    )
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token_id, token in base_tokens
    }
    id_to_bytes |= added_tokens
    token_bytes = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    )

    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge for merge in raw_merges
    )
    triples = [
        [vocabulary[token] for token in (*pair, "".join(pair))] for pair in merge_pairs
    ]
    left, right, merged = np.array(triples, np.int32).T
    # Deduplicate merge pairs, keeping the last occurrence.
    pairs, reversed_indices = np.unique(pair_keys(left, right)[::-1], return_index=True)
    ranks = (len(merged) - 1 - reversed_indices).astype(np.int32)
    return (
        Vocabulary(*from_bytes(token_bytes), np.array(list(added_tokens), np.int32)),
        Merges(byte_ids.astype(np.int32), pairs, ranks, merged.copy()),
    )


def compile_lexicon(words: pa.Array, vocabulary: Vocabulary, merges: Merges) -> bytes:
    """Build an Arrow IPC lexicon whose transducer covers ``words``, added tokens and a space."""
    words = pa.concat_arrays([vocabulary.added, pa.array([b" "]), words]).unique()
    added_ids = to_lists(vocabulary.added_ids, np.arange(len(vocabulary.added_ids) + 1))
    ids = pa.concat_arrays([added_ids, merges.encode(words[len(added_ids) :])])
    parts = (Transducer.compile(words, ids), vocabulary, merges)
    arrays = {
        field.name: getattr(part, field.name)
        for part in parts
        for field in fields(part)
    }
    row = pa.record_batch(
        {name: to_lists(a, np.array([0, len(a)])) for name, a in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, row.schema) as writer:
        writer.write(row)
    return sink.getvalue().to_pybytes()


class Codec:
    """Encoder and decoder backed by a lexicon file, memory-mapped so workers on a host share it."""

    def __init__(self, path: str):
        row = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.transducer, self.tokens, self.merges = (
            part_cls(*(row[field.name].values.to_numpy() for field in fields(part_cls)))
            for part_cls in (Transducer, Vocabulary, Merges)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        splitter = WordSplitter(self.tokens.added.to_pylist())
        encoded = []
        for chunk in iter_text_chunks(texts, ENCODING_CHUNK_BYTES):
            words, bounds = splitter(texts[chunk])
            dict_encoded = words.dictionary_encode()
            ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
            encoded.append(to_lists(ids.flatten(), ids.offsets.to_numpy()[bounds]))
        return pa.concat_arrays(encoded)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        texts = []
        for chunk in iter_chunks(lengths_to_bounds(lengths), DECODING_CHUNK_IDS):
            tokens = self.tokens.spell(
                pc.fill_null(ids[chunk].flatten(), -1).to_numpy()
            )
            data, bounds = from_bytes(tokens)
            raw_texts = to_bytes(
                data, bounds[lengths_to_bounds(lengths[chunk])]
            ).to_pylist()
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in raw_texts], pa.string()
                )
            )
        return pa.concat_arrays(texts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_known, lookup_ids = self.transducer.look_up(words)
        fallback_ids = self.merges.encode(words.filter(~is_known))
        indices = np.where(
            is_known, np.arange(len(words)), len(words) + np.cumsum(~is_known) - 1
        )
        return pa.concat_arrays([lookup_ids, fallback_ids]).take(indices)


def _require_plain_bpe(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if not (
        model.get("merges")
        and not any(map(model.get, unsupported_options))
        and config.get("normalizer") is None
        and pre_tokenizer.get("type")
        == (config.get("decoder") or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and len({token["normalized"] for token in config["added_tokens"]}) <= 1
    ):
        raise ValueError("a lexicon needs a plain byte-level BPE tokenizer")
