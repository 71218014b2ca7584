"""Tests that skew-aware operators match standard Spark results when one hot key holds a third of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, row_number

from rillmap.operators.relational import (
    get_earliest_by_key,
    get_latest_by_key,
    with_position,
    with_previous,
)
from rillmap.operators.skew import Salting, one_to_many_left_join, salted_left_join
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def facts(spark):
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 50)) AS key", "id * 7919 % 3001 AS value"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.sql(
        "VALUES ('hot', 'a'), ('hot', 'b'), ('7', 'c'), (NULL, 'd'), ('unused', 'e') AS t(key, label)"
    )


def test_salting_splits_only_the_hot_key(facts):
    salting = Salting.measure(facts, "key", rows_per_salt=200)
    assert salting.ways == {"hot": 4}
    counts_df = (
        facts.withColumn("salt", salting.one_salt(col("key")))
        .groupBy("key", "salt")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 350


def test_salted_join_matches_standard_left_join(facts, lookup):
    facts = facts.union(facts.limit(300).withColumn("key", lit(None)))
    joined_df = salted_left_join(facts, lookup, "key", rows_per_salt=200)
    assert_same_rows(joined_df, collect_rows(facts.join(lookup, "key", "left")))


def test_one_to_many_join_matches_standard_left_join(facts, lookup):
    assert_same_rows(
        one_to_many_left_join(lookup, facts, ["key"]),
        collect_rows(lookup.join(facts, "key", "left")),
    )


@pytest.mark.usefixtures("many_partitions")
def test_with_position_matches_row_number_across_partitions(facts):
    window = Window.partitionBy("key").orderBy(desc("value"))
    expected_df = facts.withColumn("position", row_number().over(window))
    assert_same_rows(
        with_position(facts, ["key"], desc("value")), collect_rows(expected_df)
    )
    expected_global = [
        (*row, n)
        for n, row in enumerate(sorted(collect_rows(facts), key=lambda row: row[1]), 1)
    ]
    assert_same_rows(with_position(facts, [], "value"), expected_global)


@pytest.mark.usefixtures("many_partitions")
def test_with_previous_matches_lag(facts):
    expected_df = facts.withColumn(
        "previous", lag("value").over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(
        with_previous(facts, ["key"], "value").select("key", "value", "previous.value"),
        collect_rows(expected_df),
    )


def test_latest_and_earliest_keep_whole_rows_and_sort_nulls_lowest(spark):
    df = spark.sql(
        "VALUES ('k', NULL, 'a'), ('k', 1, 'b'), ('k', 2, NULL) AS t(key, version, label)"
    )
    assert collect_rows(get_latest_by_key(df, ["key"], "version")) == [("k", 2, None)]
    assert collect_rows(get_earliest_by_key(df, ["key"], "version")) == [
        ("k", None, "a")
    ]
