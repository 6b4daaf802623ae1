"""Test that the key filter rejects most non-matching keys but no matches, so joins stay exact."""

import pytest

from tableferry.operators import key_filter, skew
from tableferry.operators.lookup import Lookup
from tests.builders import make_df
from tests.support import assert_rows

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture
def no_table_fits(monkeypatch) -> None:
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)


@pytest.mark.parametrize(
    ("keys_per_cell", "most_passing"),
    [(key_filter.KEYS_PER_CELL, 0.015), (key_filter.MOST_KEYS_PER_CELL, 0.5)],
)
def test_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, keys_per_cell, most_passing
):
    monkeypatch.setattr(key_filter, "MAX_CELLS", 1024)
    key_count = 1024 * keys_per_cell
    non_matching_count = 100_000
    df = spark.range(-non_matching_count, key_count)
    candidates_df, unmatched_df = key_filter.split_by_keys(
        df, spark.range(key_count), ["id"], key_count
    )
    false_positives = candidates_df.filter("id < 0").count()
    assert candidates_df.count() == key_count + false_positives
    assert unmatched_df.count() == non_matching_count - false_positives
    assert false_positives < most_passing * non_matching_count


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_joins_null_duplicate_and_narrower_keys(
    spark, folder, no_table_fits, small_keys_are_hot, how
):
    df = spark.range(3000).selectExpr(
        "id", "int(get(array(7, 8, id), int(id % 4))) AS k"
    )
    lookup_df = make_df(
        spark, "k bigint, v string", (7, "a"), (7, "b"), (2, "c"), (None, "d")
    )
    joined_df = Lookup.store(lookup_df, folder).join_sparse(df, ["k"], how)
    expected_df = df.join(lookup_df, "k", how)
    assert joined_df.columns == expected_df.columns
    assert_rows(joined_df, expected_df)


def test_supports_struct_keys_with_null_fields(spark, folder, no_table_fits):
    df = spark.range(6).selectExpr(
        "struct(nullif(id, 1) AS a, 'x' AS b) AS key", "id AS `a.b`"
    )
    excluded_keys = Lookup.store(df.filter("`a.b` < 3").select("key"), folder)
    remaining_df = excluded_keys.join_sparse(df, ["key"], "left_anti", skewed=False)
    assert_rows(remaining_df.select("`a.b`"), [(3,), (4,), (5,)])


@pytest.mark.parametrize(("how", "count"), [*zip(JOIN_TYPES, (0, 5, 0, 5))])
def test_empty_lookup_matches_no_rows(spark, folder, no_table_fits, how, count):
    empty_lookup = Lookup.store(spark.range(0), folder)
    assert empty_lookup.join_sparse(spark.range(5), ["id"], how).count() == count
