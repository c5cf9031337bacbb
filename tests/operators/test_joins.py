import pytest
from pyspark.sql.functions import array, count, expr, spark_partition_id, struct

from paytally.operators import joins
from paytally.operators.rows import DuplicateKeyError, first_per_key, require_unique
from tests.support.results import get_physical_plan, values

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return 3,000 rows, a third each with key 0 and a null key, using 50 rows per salt bucket."""
    monkeypatch.setattr(joins, "ROWS_PER_SHARE", 50)
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 END")
    return spark.range(3_000).withColumn("key", key)


@pytest.fixture
def lookup(make):
    return make.rows(
        "key long, label string", (0, "a"), (0, "b"), (7, "c"), (None, "d")
    )


def test_fits_broadcast_compares_measured_size_to_threshold(make, configure):
    small, large = (make.rows("text string", ("x" * length,)) for length in (10, 2_000))
    configure(BROADCAST_THRESHOLD_KEY, "1k")
    assert joins.fits_broadcast(small) and not joins.fits_broadcast(large)
    assert not joins.fits_broadcast(large.select(struct(array("text")).alias("nested")))
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    assert not joins.fits_broadcast(small)


def test_only_keys_exceeding_one_salt_bucket_are_skewed(skewed):
    assert values(joins.find_skewed_keys(skewed, ["key"])) == [(None, 20), (0, 21)]
    assert not joins.has_skewed_key(skewed, ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, configure, how):
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    salted = joins.join_lookup(skewed, lookup, ["key"], how)
    assert "salt" in get_physical_plan(salted)
    assert values(salted) == values(skewed.join(lookup, "key", how), *salted.columns)


def test_salting_distributes_skewed_key_across_partitions(skewed, lookup, configure):
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    configure("spark.sql.adaptive.enabled", "false")
    joined = joins.join_lookup(skewed, lookup, ["key"])
    partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_repeated_join_is_reusable_across_lookups(skewed, lookup, configure):
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    with joins.repeated_join(skewed, ["key"]) as join:
        for labels in (lookup, lookup.filter("label = 'c'")):
            expected = values(skewed.join(labels, "key"), "id", "label")
            assert values(join(labels), "id", "label") == expected


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_anti_join_is_null_safe(make, skewed, configure, threshold):
    configure(BROADCAST_THRESHOLD_KEY, threshold)
    candidates = make.rows("key long", (None,), (0,), (500,))
    assert values(joins.anti_join(candidates, skewed, ["key"])) == [500]


@pytest.mark.parametrize("threshold", ["10MB", "64b", "-1"])
def test_semi_join_is_exact_with_sparse_saturated_or_disabled_filter(
    spark, skewed, configure, threshold
):
    configure(BROADCAST_THRESHOLD_KEY, threshold)
    matched = joins.semi_join(skewed, spark.range(-700, 6_000, 7))
    assert values(matched, "id") == list(range(0, 3_000, 7))


def test_first_per_key_uses_partial_aggregation_and_breaks_all_ties(make):
    df = make.rows(
        "key long, rank long, label string", (1, 2, "a"), (1, 1, "c"), (1, 1, "b")
    )
    deduplicated = first_per_key(df, ["key"], ["rank"], copies=count("*"))
    assert values(deduplicated) == [(1, 1, "b", 3)]
    assert "partial_min" in get_physical_plan(
        deduplicated
    ) and "Window" not in get_physical_plan(deduplicated)


def test_require_unique_raises_on_duplicate_key(lookup):
    require_unique(lookup, ["label"])
    with pytest.raises(DuplicateKeyError, match="'key': 0"):
        require_unique(lookup, ["key"])
