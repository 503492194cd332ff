import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import greatest, lit

from loadbay.llm import queries
from loadbay.llm.sharding import assign_shards, write_shards
from tests.llm.support import assert_columns_preserved, documents, edge_case_rows
from tests.support import (
    NO_PARTITION_COALESCING,
    assert_rows,
    get_max_partition_fraction,
    get_query_plan,
    collect_rows,
    settings,
)


def shard_sizes(sharded_df, num_shards):
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots = defaultdict(list)
    for shard, slot in sorted(collect_rows(sharded_df.select("shard", "slot"))):
        assert 0 <= shard < num_shards and slot == len(slots[shard])
        slots[shard].append(slot)
    return [len(slots[shard]) for shard in range(num_shards)]


def make_doc_ids_df(spark, num_rows):
    return spark.range(num_rows).toDF("doc_id")


def test_query_balances_shards_without_python_workers(spark, corpus_dir):
    sharded_df = queries.ring_shards(spark, corpus_dir)
    docs = collect_rows(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    encoded = [(doc_id, text.encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)
    counts = shard_sizes(sharded_df, 16)
    assert max(counts) - min(counts) <= 1
    assert not any(
        keyword in get_query_plan(sharded_df)
        for keyword in ("Python", "Arrow", "ExistingRDD")
    )


@pytest.mark.parametrize("slack", [0, 0.05])
def test_adding_a_shard_or_rows_reassigns_few_rows(spark, slack):
    def get_assignments(num_rows, num_shards):
        sharded_df = assign_shards(
            make_doc_ids_df(spark, num_rows), num_shards, slack=slack
        )
        assert (
            max(shard_sizes(sharded_df, num_shards))
            < (1 + slack) * num_rows / num_shards + 1
        )
        return set(collect_rows(sharded_df.select("doc_id", "shard")))

    baseline = get_assignments(20_000, 16)
    assert len(baseline - get_assignments(20_000, 17)) < 2 * 20_000 / 17
    assert len(baseline - get_assignments(20_200, 16)) < 2 * 200


def test_skewed_key_is_spread_across_shards_and_partitions(spark):
    skewed_df = make_doc_ids_df(spark, 9000).withColumn(
        "host", greatest("doc_id", lit(4500))
    )
    with settings(spark, NO_PARTITION_COALESCING):
        sharded_df = assign_shards(skewed_df, 9, key=["host"], tie_break=["doc_id"])
        assert shard_sizes(sharded_df, 9) == [1000] * 9
        assert get_max_partition_fraction(sharded_df) < 0.35


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_fewer_rows_than_shards(spark, rows):
    sharded_df = assign_shards(
        documents(spark, rows).withColumn("slot", lit("replaced")), 16
    )
    assert_columns_preserved(sharded_df.drop("shard", "slot"), rows)
    assert max(shard_sizes(sharded_df, 16)) <= 1


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_doc_ids_df(spark, 300), 3), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(100))
