"""Test that execution strategies produce the same results above and below their size thresholds."""

import pytest
from pyspark.sql.functions import asc, col, desc, spark_partition_id, when

from pigeonhole import execution
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture
def skewed(spark):
    return spark.range(0, 900, 1, 3).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 5 THEN id % 50 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, skewed, how):
    lookup_df = create_df(
        spark,
        [(key, f"name {key}") for key in [*range(30), 7]],
        "key bigint, name string",
    )
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(execution, "_ROWS_PER_SALT", 20)
    actual_df = execution.skew_aware_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(
        collect_rows(actual_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("limit", [10, 10_000], ids=["by ranges", "in one task"])
def test_rows_are_numbered_without_gaps(spark, monkeypatch, skewed, limit):
    monkeypatch.setattr(execution, "MAX_ROWS_RANKED_IN_ONE_TASK", limit)
    numbered_rows = execution.add_row_numbers(
        skewed.dropna(), [desc("key"), asc("id")], "place"
    ).collect()
    assert [
        row.place for row in sorted(numbered_rows, key=lambda row: (-row.key, row.id))
    ] == list(range(len(numbered_rows)))


def test_repartitions_only_small_tables(spark, monkeypatch, tmp_path, skewed):
    skewed.coalesce(1).write.parquet(f"{tmp_path}/one file")
    df = spark.read.parquet(f"{tmp_path}/one file")
    assert execution.repartition_if_small(df).rdd.getNumPartitions() == 4
    monkeypatch.setattr(execution, "_SMALL_INPUT_BYTES_PER_CORE", 100)
    assert execution.repartition_if_small(df) is df


def test_fingerprint_depends_on_content_but_not_row_order(skewed):
    modified_df = skewed.withColumn(
        "key", when(col("id") == 77, 0).otherwise(col("key"))
    )
    original_hash, shuffled_hash, modified_hash = map(
        execution.fingerprint, [skewed, skewed.repartition(5), modified_df]
    )
    assert original_hash == shuffled_hash != modified_hash


def test_repartitions_large_file_with_single_row_group(spark, generated_dir):
    docs_df = spark.read.parquet(f"{generated_dir}/sf0.1/documents.parquet")
    assert (
        execution.repartition_if_small(docs_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 4
    )


def test_cached_dataframe_is_unpersisted_on_error(skewed):
    with pytest.raises(ZeroDivisionError), execution.cached(skewed, "key") as cached_df:
        assert cached_df.columns == ["key"] and cached_df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not cached_df.storageLevel.useMemory
