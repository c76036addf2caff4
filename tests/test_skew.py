"""Tests that joins, running counts and rankings stay correct and evenly partitioned under key skew."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from earworm import limits
from earworm.operators.expansion import explode_distinct_values
from earworm.operators.ranking import with_row_index, top_n_per_group
from earworm.operators.skew import find_hot_keys, is_broadcastable, skew_join
from tests.support import assert_same_rows, create_df, get_physical_plan, rows_of

FACT_SCHEMA = "key int, value int"


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with many shuffle partitions and with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set(limits.HOT_KEY_ROWS.name, 100)
    return session


def make_skewed_rows(hot_key: int | None, hot_cardinality: int) -> list[tuple]:
    """Generate 6,000 rows, a third of them for `hot_key` with up to `hot_cardinality` distinct values."""
    rng = random.Random(6)
    rows = [(hot_key, rng.randrange(hot_cardinality)) for _ in range(2000)]
    rows += [(rng.randrange(1, 400), rng.randrange(20)) for _ in range(4000)]
    return rng.sample(rows, len(rows))


def max_partition_share(df, partition_col) -> float:
    sizes = Counter(rows_of(df.select(partition_col)))
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key", [0, 1000, None], ids=["matched", "unmatched", "null"]
)
def test_salted_join_matches_unsalted_join(wide, how, hot_key):
    fact_df = create_df(wide, make_skewed_rows(hot_key, 50), FACT_SCHEMA)
    dim_df = create_df(
        wide,
        [(0, "twice"), (None, "null"), *enumerate(map(str, range(300)))],
        "key int, name string",
    )
    assert_same_rows(
        skew_join(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize("hot_values", [1000, 1], ids=["distinct rows", "copies"])
def test_skew_join_spreads_hot_key_across_partitions(wide, hot_values):
    fact_df = create_df(wide, make_skewed_rows(0, hot_values), FACT_SCHEMA)
    dim_df = create_df(wide, zip(range(400)), "key int")
    assert (
        max_partition_share(fact_df.join(dim_df, "key"), spark_partition_id()) > 1 / 3
    )
    assert (
        max_partition_share(skew_join(fact_df, dim_df, "key"), spark_partition_id())
        < 1 / 6
    )


def test_dimension_is_broadcast_only_within_size_threshold(spark, wide):
    for session, is_broadcast in ((spark, True), (wide, False)):
        joined_df = skew_join(
            create_df(session, [(1, 1)], FACT_SCHEMA),
            create_df(session, [(1,)], "key int"),
            "key",
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_detects_hot_key_in_highly_compressed_duplicates(spark, tmp_path):
    spark.range(3_000_000).select(lit(7).alias("key")).write.parquet(
        str(tmp_path / "copies")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "copies"))
    assert is_broadcastable(duplicates_df) and find_hot_keys(duplicates_df, ["key"])


def test_hot_key_count_is_bounded_with_many_frequent_keys(wide):
    hot_keys = find_hot_keys(
        wide.range(100_000).select((col("id") % 200).alias("key")), ["key"]
    )
    assert len(hot_keys.slices) <= 24 and sum(hot_keys.slices.values()) <= 3 * 24


@pytest.mark.parametrize("partitions", [1, 4, 32])
def test_row_numbers_do_not_depend_on_partitioning(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    names = [f"key{i}" for i in range(2000)]
    indexed_df = with_row_index(
        create_df(session, zip(names), "name string"), ["name"], "number"
    )
    assert rows_of(indexed_df) == list(zip(sorted(names), range(2000)))


@pytest.mark.parametrize("n", [3, 1500], ids=["short", "too long for Spark's own cut"])
def test_top_n_per_group_with_hot_key(wide, n):
    rows = make_skewed_rows(0, 100_000)
    counts = Counter()
    expected = []
    for key, value in sorted(rows):
        counts[key] += 1
        expected += [(key, value, counts[key])] * (counts[key] <= n)
    assert_same_rows(
        top_n_per_group(create_df(wide, rows, FACT_SCHEMA), ["key"], ["value"], n),
        expected,
    )


@pytest.mark.parametrize("max_inline", [10, 2], ids=["as a literal", "by a join"])
def test_explode_distinct_values_repeats_rows_for_each_label(spark, max_inline):
    labels_df = create_df(spark, zip("abcab"), "label string")
    exploded_df = explode_distinct_values(
        create_df(spark, [(1,), (2,)], "key int"), labels_df, "label", max_inline
    )
    assert rows_of(exploded_df) == [(key, label) for key in (1, 2) for label in "abc"]
