"""Test the compiled lexicon against the tokenizers library. All texts are synthetic."""

import os
import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isobeat.llm.bpe import Lexicon, decode_tokens, encode_texts
from isobeat.llm.kernels import byte_words
from isobeat.llm.kernels.lexicon import Codec, compile_lexicon, parse_tokenizer
from isobeat.llm.kernels.transducer import Transducer
from isobeat.llm.queries import bpe_round_trip
from isobeat.llm.tokenizer import read_tokenizer_json
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
)
from tests.support import get_physical_plan, collect_rows, create_df

ID_LIST_TYPE = pa.list_(pa.int32())
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x1c\x85\xa0\u2028\u3000'sStdm1½!é😀中\u0301\x00",
        "re",
        "ll",
        " the",
        "  ",
    ]
    + ["<|endoftext|>", "<|endof", "text|>", "aaaaa" * 11]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer_json(None))


@pytest.fixture(scope="module")
def codec(tmp_path_factory):
    words = pa.array(
        [b" the", b"'s", b"s", b" re", b"\n", "é".encode(), b" thes", b"ll"]
    )
    path = tmp_path_factory.mktemp("lexicon") / "small.lexicon"
    path.write_bytes(
        compile_lexicon(words, *parse_tokenizer(read_tokenizer_json(None)))
    )
    return Codec(str(path))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def count_minimal_states(entries):
    """Count the minimal transducer's states from the distinct residuals of the word prefixes."""
    entries, residuals = {word.encode(): ids for word, ids in entries.items()}, set()
    for prefix in {word[:size] for word in entries for size in range(len(word) + 1)}:
        suffixes = {
            key[len(prefix) :]: ids
            for key, ids in entries.items()
            if key.startswith(prefix)
        }
        n_emitted = len(commonprefix(list(suffixes.values())))
        residuals.add(
            frozenset((word, tuple(ids[n_emitted:])) for word, ids in suffixes.items())
        )
    return len(residuals) + 1


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(library, text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(50_200, 50_300), max_size=12))
def test_decode_matches_reference(codec, library, ids):
    decoded = codec.decode(pa.array([ids], ID_LIST_TYPE)).to_pylist()
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


def test_unseen_words_of_any_length_match_reference(codec, library):
    rng = random.Random(0)
    sizes = [*range(1, 100), 5000]
    alphabets = ("etaoinsh", "=-", "0", "éя")
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sizes
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("aé", max_size=4), st.lists(st.integers(0, 2), max_size=3), min_size=1
    ),
    st.lists(st.text("a é", max_size=5)),
)
def test_transducer_is_minimal_and_accepts_only_compiled_words(entries, extra_words):
    words = pa.array(list(entries), pa.binary())
    transducer = Transducer.compile(
        words, pa.array(list(entries.values()), ID_LIST_TYPE)
    )
    assert transducer.states == count_minimal_states(entries)
    queries = [*entries, *extra_words]
    is_known, ids = transducer.look_up(pa.array(queries, pa.binary()))
    actual = [
        output if known else None for known, output in zip(is_known, ids.to_pylist())
    ]
    assert actual == list(map(entries.get, queries))


def test_word_counts_are_correct_when_flushed_early(monkeypatch):
    monkeypatch.setattr(byte_words, "COUNTS_HELD", 1)
    batches = [pa.record_batch({"text": ["a b b", ""]})] * 3
    counts = Counter()
    for batch in byte_words.count_words(iter(batches), []):
        counts.update(dict(zip(*batch.to_pydict().values())))
    assert counts == {b"a": 3, b" b": 6}


def test_saved_lexicon_contains_most_frequent_words(spark, tmp_path):
    docs = documents(spark, [(1, "x often often often tie2 tie2 tie1 tie1 rare", None)])
    lexicon = Lexicon.compile(docs, str(tmp_path / "two"), max_words=3)
    assert Lexicon.load(spark, str(tmp_path / "two")) == lexicon
    transducer = Codec(str(tmp_path / "two" / lexicon.file_name)).transducer
    is_known, _ = transducer.look_up(
        pa.array([b" tie", b" often", b"1", b" rare", b" ofte"])
    )
    assert is_known.tolist() == [True, True, False, False, False]
    assert not transducer.masks.flags.owndata and not transducer.masks.flags.writeable
    with pytest.raises(FileExistsError):
        Lexicon.compile(docs, str(tmp_path / "two"))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        parse_tokenizer(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )


def test_edge_case_token_ids_are_independent_of_lexicon(
    odd_docs, no_docs, library, tmp_path
):
    expected = Counter(
        (key, tuple(encode_with_reference(library, text)), text or "")
        for key, text, _ in EDGE_CASE_ROWS
    )
    for name, corpus in {"own": odd_docs, "empty": no_docs}.items():
        lexicon = Lexicon.compile(corpus, str(tmp_path / name))
        decoded_df = decode_tokens(encode_texts(odd_docs, lexicon), lexicon)
        assert (
            Counter(
                (r.doc_id, tuple(r.token_ids), r.decoded) for r in decoded_df.collect()
            )
            == expected
        )
    assert_extra_columns_preserved(decoded_df, replaced=["token_ids"])
    assert decode_tokens(encode_texts(no_docs, lexicon), lexicon).count() == 0

    invalid_ids = [(None,), ([64, None, -3, 2**40],)]
    token_ids_df = create_df(
        odd_docs.sparkSession, invalid_ids, "token_ids array<long>"
    )
    assert collect_rows(decode_tokens(token_ids_df, lexicon), "decoded") == [
        ("",),
        ("a",),
    ]


def test_query_matches_reference_and_encodes_once(
    spark, sample_dir, sample_rows, library
):
    def compute_digests(text):
        ids = encode_with_reference(library, text)
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return len(ids), *(sha256(value.encode()).hexdigest() for value in texts)

    report_df = bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(report_df).count("encode(") == 1
    assert {row[0]: row[1:] for row in report_df.collect()} == {
        row["doc_id"]: compute_digests(row["text"]) for row in sample_rows("documents")
    }
