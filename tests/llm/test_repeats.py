import os
import re
from collections import Counter
from itertools import compress, pairwise
from random import Random
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from paytally.llm.dedup import bwt, repeats
from paytally.llm.dedup.anchors import Anchors
from paytally.llm.dedup.repeats import RepeatConfig, find_repeats, remove_repeats
from paytally.llm.queries import repeated_passages
from paytally.llm.support.tasks import SLICE_BYTES, map_groups
from paytally.operators.joins import join_lookup
from tests.llm.corpus import collect_row_counts, generate_text, sha256, utf8

STRINGS = st.lists(
    st.lists(st.sampled_from(b"aab\0\xff"), max_size=30).map(bytes), min_size=1
)


def windows(text, width):
    return [text[offset : offset + width] for offset in range(len(text) - width + 1)]


def brute_force(texts, width):
    """Yield the removed spans and remaining bytes for each text."""
    counts = Counter(hash(window) for text in texts for window in windows(text, width))
    for text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for offset, window in enumerate(windows(text, width)):
            if counts[hash(window)] > 1:
                keep_mask[offset : offset + width] = bytes(width)
        yield [run.span() for run in re.finditer(b"\0+", keep_mask)], bytes(
            compress(text, keep_mask)
        )


def find_passages_by_sorting(texts, width, words):
    """Return each text's spans covered by repeats of at least `width` bytes or `words` words."""
    min_length = min(width, 2 * words - 1)
    counts = Counter(
        hash(prefix) for text in texts for prefix in windows(text, min_length)
    )
    suffixes = sorted(
        (text[offset : offset + width], text_index, offset)
        for text_index, text in enumerate(texts)
        for offset, prefix in enumerate(windows(text, min_length))
        if counts[hash(prefix)] > 1
    )
    keep_masks = [bytearray(b"\1" * len(text)) for text in texts]
    for pair in pairwise(suffixes):
        common_prefix = os.path.commonprefix([suffix for suffix, _, _ in pair])
        if len(common_prefix) == width or len(common_prefix.split()) >= words:
            for _, text_index, offset in pair:
                keep_masks[text_index][offset : offset + len(common_prefix)] = bytes(
                    len(common_prefix)
                )
    return [[run.span() for run in re.finditer(b"\0+", mask)] for mask in keep_masks]


@settings(deadline=None, database=None)
@given(shards=st.lists(STRINGS, min_size=1, max_size=3), depth=st.integers(1, 9))
def test_bwt_merge_matches_full_suffix_sort(shards, depth):
    merged = bwt.MergedSuffixes([bwt.transform(strings) for strings in shards], depth)
    suffixes = [
        text[offset : offset + depth]
        for strings in shards
        for text in [*strings, b""]
        for offset in range(len(text) + 1)
    ]
    sorted_suffixes = sorted(suffixes)
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert merged.common_prefixes.tolist() == prefix_lengths
    counts = Counter(suffixes)
    is_repeated = [len(suffix) == depth and counts[suffix] > 1 for suffix in suffixes]
    assert merged.repeated(np.ones(len(suffixes))).tolist() == is_repeated


@settings(deadline=None, database=None, max_examples=300)
@given(texts=STRINGS, choices=st.integers(1, 6))
def test_duplicate_windows_share_fingerprint_counted_at_least_twice(texts, choices):
    runs = Anchors(6, choices).runs(texts)
    use_counts, fingerprints = Counter(), {}
    for text_index, fingerprint, start, stop, use_count in zip(*runs.values()):
        use_counts[fingerprint] += use_count
        for window in windows(texts[text_index], 6)[start:stop]:
            fingerprints.setdefault(window, []).append(fingerprint)
    assert sum(map(len, fingerprints.values())) == sum(
        len(windows(text, 6)) for text in texts
    )
    for first, *others in fingerprints.values():
        assert not others or (set(others) == {first} and use_counts[first] > 1)


def test_repeat_removal_matches_brute_force(spark, tables, mixed_rows):
    ascii_text = generate_text(30, 200).replace("é", "e")
    edge_cases = [
        (20_000, f"1{ascii_text[:400]}2{ascii_text[500:899]}3"),
        (20_001, f"4{ascii_text[:400]}5{ascii_text[500:899]}6"),
        (20_002, "y" * 400),
        (20_003, "z" * 401),
    ]
    rows = mixed_rows + edge_cases
    tables.documents(rows)
    texts = [utf8(text) for _, text in rows]
    passage_totals = [
        (sum(stop - start for start, stop in runs), len(runs))
        for runs in find_passages_by_sorting(texts, 400, 51)
    ]
    reference_results = zip(rows, texts, brute_force(texts, 400), passage_totals)
    expected = Counter(
        (
            doc_id,
            len(text),
            len(text) - len(remaining),
            len(spans),
            sha256(remaining),
            *totals,
        )
        for (doc_id, _), text, (spans, remaining), totals in reference_results
    )
    assert collect_row_counts(repeated_passages(spark, tables.folder)) == expected
    assert [row[2] for row in list(expected)[-4:]] == [400, 400, 0, 401]


def test_reports_repeats_over_50_words_regardless_of_byte_length(spark, tables):
    words_51 = " ".join(ascii_letters[:51])
    words_50 = " ".join(ascii_letters[::-1][:50])
    texts = [
        f"<{words_51}<",
        words_51,
        f"<{words_50}<",
        f">{words_50}>",
        generate_text(34, 80),
        None,
    ]
    documents = tables.documents(list(enumerate(texts)))
    rows = sorted(repeated_passages(spark, tables.folder).collect())
    actual = [(row.n_removed, row.n_passage_bytes, row.n_passages) for row in rows]
    assert actual == [(0, 101, 1)] * 2 + [(0, 0, 0)] * 4
    deduplicated = remove_repeats(documents, RepeatConfig(words=51)).select(
        "doc_id", "text"
    )
    assert dict(deduplicated.collect()) == {0: "<<", **dict(enumerate(texts[2:], 2))}


@pytest.mark.parametrize("merge_bytes", [60, 400_000])
def test_passage_boundaries_are_exact_even_in_oversized_groups(tables, merge_bytes):
    rng, passage = Random(2), generate_text(35, 14)

    def generate_segment():
        shared_text = rng.choice([passage, "a bc " * 12, "q" * 50, "no  \t\n to " * 5])
        noise = "".join(rng.choices("xy ", k=rng.randrange(12)))
        return shared_text[rng.randrange(9) : rng.choice([22, 36, 99])] + noise

    texts = [
        "".join(generate_segment() for _ in range(rng.randrange(4))) for _ in range(80)
    ]
    documents = tables.documents(list(enumerate(texts)))
    config = RepeatConfig(window=40, merge_bytes=merge_bytes, words=6)
    rows = sorted(find_repeats(documents, config).collect())
    texts = [utf8(text) for text in texts]
    assert [(list(map(tuple, row.spans)), row.kept) for row in rows] == list(
        brute_force(texts, 40)
    )
    assert [list(map(tuple, row.passages)) for row in rows] == find_passages_by_sorting(
        texts, 40, 6
    )
    assert any(row.passages and not row.spans for row in rows)


def test_passage_in_every_document_is_split_without_losing_matches(tables):
    rng, passage = Random(0), generate_text(31, 30)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(70)))

    texts = [
        f"{generate_noise()}{passage[rng.randrange(9) :]}{generate_noise()}"
        for _ in range(200)
    ]
    documents = tables.documents(list(enumerate(texts)))
    rows = sorted(
        find_repeats(documents, RepeatConfig(window=40, merge_bytes=500)).collect()
    )
    actual = [([tuple(span) for span in row.spans], row.kept) for row in rows]
    assert actual == list(brute_force([utf8(text) for text in texts], 40))


def test_resplit_pieces_limits_output_batch_size():
    texts = [utf8(generate_text(seed, 2_000)) for seed in range(3)]
    position_columns = {"document": [0, 1, 2], "origin": [0] * 3, "reach": [0] * 3}
    input_batch = pa.record_batch(position_columns | {"text": texts})
    batches = [
        batch["text"] for batch in repeats._resplit_pieces(400, 1, iter([input_batch]))
    ]
    assert sum(batches, []) == [
        window for text in texts for window in windows(text, 400)
    ]
    assert max(sum(map(len, batch)) for batch in batches) < SLICE_BYTES + 400


def test_large_groups_are_distributed_across_merges(tables, monkeypatch):
    merge_sizes = []

    def spy_map_groups(df, *args):
        if "text" in df.columns:
            merge_sizes.extend(
                n for _, n in df.groupBy("merge").agg(F.sum(length("text"))).collect()
            )
        return map_groups(df, *args)

    monkeypatch.setattr(repeats, "map_groups", spy_map_groups)
    texts = [generate_text(seed, 200).replace("é", "e")[:900] for seed in range(100)]
    documents = tables.documents(list(enumerate(texts * 2)))
    assert collect_row_counts(
        find_repeats(documents, RepeatConfig(merge_bytes=500)), "kept"
    ) == {(b"",): 200}
    assert max(merge_sizes) <= 2 * 500


def test_periodic_text_has_bounded_join_fanout(tables, monkeypatch):
    row_counts = []

    def spy_join_lookup(*args):
        joined = join_lookup(*args)
        row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(repeats, "join_lookup", spy_join_lookup)
    texts = [f"{i}<{'one two three four ' * (100 + i)}>{i}" for i in range(30)]
    documents = tables.documents(list(enumerate(texts)))
    rows = sorted(
        find_repeats(documents, RepeatConfig(window=101, merge_bytes=10_000)).collect()
    )
    actual = [([tuple(span) for span in row.spans], row.kept) for row in rows]
    assert actual == list(brute_force([utf8(text) for text in texts], 101))
    assert max(row_counts) < 30 * len(texts)


def test_preserves_bytes_between_repeats_for_any_period_length(tables):
    rng = Random(1)
    pattern = generate_text(33, 20).replace("é", "e")

    def generate_segment():
        period = rng.choice([1, 2, 5, 23, 24, 25, 26, 60])
        noise = "".join(rng.choices("XYZ0123456789", k=rng.randrange(3)))
        return (pattern[:period] * 200)[: rng.choice([23, 24, 25, 49, 200])] + noise

    texts = ["".join(generate_segment() for _ in range(6)) for _ in range(60)]
    texts.append("".join(f"{pattern[:24]}{separator}" for separator in "!#$%&()*+"))
    documents = tables.documents(list(enumerate(texts)))
    rows = sorted(
        find_repeats(documents, RepeatConfig(window=24, merge_bytes=40)).collect()
    )
    actual = [([tuple(span) for span in row.spans], row.kept) for row in rows]
    assert actual == list(brute_force([utf8(text) for text in texts], 24))


def test_repeat_removal_keeps_utf8_valid_and_drops_emptied_rows(tables):
    # The two accented letters share their first UTF-8 byte, so it is part of the repeat.
    passage = generate_text(32, 100)
    documents = tables.documents(
        [(1, f"a{passage}é1"), (2, f"b{passage}è2"), (3, passage), (4, None), (5, " ")]
    )
    deduplicated = remove_repeats(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert dict(deduplicated.select("doc_id", "text").collect()) == {
        1: "a1",
        2: "b2",
        4: None,
        5: " ",
    }
