from collections import Counter
from itertools import combinations
from random import Random

import numpy as np

from paytally.llm.dedup.components import roots
from paytally.llm.dedup.minhash import MinHash
from paytally.llm.dedup.near import drop_near_duplicates, near_duplicate_groups
from paytally.llm.queries import near_duplicates
from paytally.llm.support.tables import scratch
from paytally.operators.rows import create_local_df
from tests.llm.corpus import collect_row_counts, generate_text, utf8


def shingles(text):
    words = utf8(text).lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 0.7 < len(left) / len(right) < 1.4
            and (overlap := len(left & right))
        ):
            if 100 * overlap >= 75 * (len(left) + len(right) - overlap):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    min_id_by_group = {}
    for doc_id, group in sorted(
        (row[0], g) for row, g in zip(rows, groups) if row[0] is not None
    ):
        min_id_by_group.setdefault(group, doc_id)
    return Counter(
        (
            doc_id,
            len(doc_shingles),
            min_id_by_group.get(group),
            doc_id == min_id_by_group.get(group),
        )
        for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force(spark, tables, mixed_rows):
    words = generate_text(20, 104).split()
    threshold_boundary_rows = [
        (20_000, " ".join(words)),
        (20_001, " ".join(words[:79])),
        (20_002, " ".join(words[26:])),
    ]
    rows = mixed_rows + threshold_boundary_rows
    tables.documents(rows)
    actual = collect_row_counts(near_duplicates(spark, tables.folder))
    assert actual == brute_force(rows)
    assert {(20_001, 75, 20_000, False), (20_002, 74, 20_002, True)} <= set(actual)


def test_tiling_large_buckets_preserves_duplicate_groups(tables):
    rng, base_text = Random(0), generate_text(7, 120)
    texts = [apply_random_edits(base_text, rng, rng.randint(1, 5)) for _ in range(150)]
    texts += [apply_random_edits(text, rng, 2) for text in texts[:60]]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    expected = brute_force(rows)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert (
        collect_row_counts(
            near_duplicate_groups(tables.documents(rows), tile_size=5_000)
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(tables):
    text = generate_text(8, 100)
    duplicates = [(3, text), (3, text), (3, f"{text} more"), (9, text), (None, text)]
    documents_df = tables.documents(
        [*duplicates, (4, None), (5, None), (6, generate_text(9, 50))]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 4, 5, 6]


def test_long_chain_forms_single_connected_component(spark):
    nodes = Random(0).sample(range(100), 60)
    edges_df = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (200, 201), (7, 7)], "a long, b long"
    )
    with scratch(spark) as materialize:
        actual = dict(roots(edges_df, materialize).collect())
    assert actual == {node: min(nodes) for node in nodes if node != min(nodes)} | {
        201: 200
    }


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash, match_counts = MinHash(), []
    for seed in range(300):
        words = generate_text(seed, 104).encode().split()
        (*_, signature_a), (*_, signature_b) = minhash.sketch(
            [b" ".join(words), b" ".join(words[:79])]
        )
        match_counts.append((signature_a == signature_b).sum())
    assert abs(np.mean(match_counts) - 96) < 1 and abs(np.std(match_counts) - 4.9) < 0.7
    assert min(match_counts) > minhash.match_threshold
