import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, decoders, pre_tokenizers

from paytally.llm.queries import bpe_round_trip
from paytally.llm.tokens import bpe
from paytally.llm.tokens.tokenizer import Encoder
from paytally.operators.rows import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, sha256

WHITESPACE_FRAGMENTS = [*"a1é.   \n\t\x1c\x85\xa0\u2003\u3000日", "'s", "<|endoftext|>"]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def byte_level_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(
    scope="module", params=[False, True], ids=["as written", "with a first space"]
)
def byte_level_encoder(request, byte_level_file):
    tokenizer = Tokenizer.from_file(byte_level_file)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=request.param)
    return Encoder(tokenizer.to_str())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text(st.characters(max_codepoint=0x600) | st.sampled_from("aΣİ'., ")))
)
def test_encoder_fast_paths_preserve_token_ids(encoder, tokenizer, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == [encode_token_ids(tokenizer, text) for text in texts]


def test_round_trip_matches_reference_tokenizer(spark, tables, mixed_rows, tokenizer):
    tables.documents(mixed_rows)
    expected = Counter()
    for doc_id, text in mixed_rows:
        ids = encode_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(decoded.encode())
        ] += 1
    assert collect_row_counts(bpe_round_trip(spark, tables.folder)) == expected


@pytest.mark.parametrize("head_words", [0, 300])
def test_token_ids_are_independent_of_head_word_count(tables, tokenizer, head_words):
    encoded_df = bpe.encode(
        tables.documents(EDGE_CASE_ROWS).repartition(3), head_words=head_words
    )
    expected = Counter(
        (doc_id, *encode_token_ids(tokenizer, text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded_df.collect()) == expected


def test_head_words_include_frequent_long_words_without_evicting_short_words(spark):
    word_counts = {"-" * 80: 9_000, "=" * 70: 500, "x" * 5_000: 50, "the": 20, "of": 2}
    word_counts |= {f"rare{i}": 1 for i in range(100)}
    counts_df = create_local_df(spark, word_counts.items(), "word string, count long")
    head_df = counts_df.filter(bpe._head_word_condition(counts_df, head_words=100))
    assert {row.word for row in head_df.collect()} == {"-" * 80, "the", "of"}


def test_decode_uses_configured_decoder_and_skips_unknown_ids(
    spark, tokenizer, tmp_path
):
    tokenizer_with_decoder = Tokenizer.from_str(tokenizer.to_str())
    tokenizer_with_decoder.decoder = decoders.BPEDecoder()
    tokenizer_with_decoder.save(path := str(tmp_path / "tokenizer.json"))
    rows = [
        (1, None),
        (2, []),
        (3, [10**6, None]),
        (3, [-1, *encode_token_ids(tokenizer, "Unusually so")]),
    ]
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "doc_id long, ids array<int>"), path
    )
    actual = [(row.doc_id, row.text) for row in decoded_df.collect()]
    assert actual == [(1, ""), (2, ""), (3, ""), (3, "unusually so")]


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(WHITESPACE_FRAGMENTS)).map("".join) | st.text()
    )
)
def test_splitting_before_spaces_preserves_byte_level_ids(byte_level_encoder, texts):
    assert byte_level_encoder.split is not None
    encoded = byte_level_encoder.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == [
        encode_token_ids(byte_level_encoder.tokenizer, text) for text in texts
    ]


def test_byte_level_round_trip_is_lossless(tables, byte_level_file):
    tokenizer = Tokenizer.from_file(byte_level_file)
    rows = bpe.round_trip(
        tables.documents(EDGE_CASE_ROWS), byte_level_file, head_words=300
    ).collect()
    assert Counter((row.doc_id, row.decoded, *row.ids) for row in rows) == Counter(
        (doc_id, text or "", *encode_token_ids(tokenizer, text))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_rejects_tokenizers_that_match_across_spaces(tables, byte_level_file, tmp_path):
    no_regex_tokenizer, rstrip_tokenizer = (
        Tokenizer.from_file(byte_level_file) for _ in range(2)
    )
    no_regex_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    rstrip_tokenizer.add_tokens([AddedToken("<mark>", rstrip=True)])
    for tokenizer in (no_regex_tokenizer, rstrip_tokenizer):
        tokenizer.save(path := str(tmp_path / "tokenizer.json"))
        with pytest.raises(ValueError, match="across spaces"):
            bpe.encode(tables.documents([]), path)
