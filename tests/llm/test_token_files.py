import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paytally.llm.queries import token_file_round_trip
from paytally.llm.tokens.files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from paytally.llm.tokens.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from tests.llm.corpus import generate_text


def build_frequency_table(ids):
    return FrequencyTable.from_counts(np.bincount(ids))


@settings(deadline=None, database=None)
@given(
    ids=st.lists(st.sampled_from([0, 0, 0, 1, 2, 300, 70_000]), max_size=300),
    lanes=st.integers(1, 5),
    steps=st.integers(1, 20),
    bounds=st.tuples(st.integers(0, 300), st.integers(0, 320)).map(sorted),
)
def test_decodes_arbitrary_block_slice(ids, lanes, steps, bounds):
    table = FrequencyTable.from_bytes(
        build_frequency_table(np.array(ids, int)).to_bytes()
    )
    block = encode_block(np.array(ids, int), table, lanes, steps)
    assert decode_block(block, table).tolist() == ids
    assert decode_block(block, table, *bounds).tolist() == ids[slice(*bounds)]


def test_encoded_size_is_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.2, 1_000_000) % 40_000
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy_bytes = -(probabilities * np.log2(probabilities)).sum() * len(ids) / 8
    assert len(encode_block(ids, build_frequency_table(ids))) < 1.02 * entropy_bytes


def test_corrupt_block_or_mismatched_frequency_table_raises():
    ids = np.random.default_rng(0).integers(0, 50, 5_000)
    block = encode_block(ids, build_frequency_table(ids))
    # Synthetic corruption: a truncated block, a flipped bit and an empty block.
    for corrupt_block in (
        block[:-4],
        block[:40] + bytes([block[40] ^ 1]) + block[41:],
        b"",
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, build_frequency_table(ids))
    with pytest.raises(CorruptBlockError):
        decode_block(block, build_frequency_table(ids[:500]))
    with pytest.raises(ValueError, match="no slot"):
        encode_block(np.array([1]), build_frequency_table([0, 2]))


def test_round_trip_stores_documents_in_id_order(spark, tables, mixed_rows, tokenizer):
    tables.documents(mixed_rows)
    rows = sorted(
        token_file_round_trip(spark, tables.folder).collect(), key=lambda row: row.start
    )

    expected = Counter()
    for doc_id, text in mixed_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))] += 1
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]


def test_reads_token_range_across_blocks_with_custom_tokenizer(spark, tables, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [generate_text(seed, 100) for seed in range(60)]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        tables.documents(list(enumerate(texts))),
        output_dir,
        70_000,
        tokenizer_path,
        2_000,
    )

    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    token_stream = [
        token_id for encoding in encodings for token_id in [*encoding.ids, 70_000]
    ]
    chunks = sorted(read_token_range(spark, output_dir, 1_234, 9_876).collect())
    assert len(chunks) > 3 and chunks[0].start == 1_234
    ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4")
    assert ids.tolist() == token_stream[1_234:9_876]

    with pytest.raises(FileExistsError):
        write_token_files(tables.documents([]), output_dir, 2)
    first_file = min(Path(output_dir).glob("*.rans"))
    first_file.write_bytes(first_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="CorruptBlockError"):
        read_token_files(spark, output_dir).collect()
