"""Tests for stratified sharding: shard sizes, source proportions and output files."""

from collections import Counter

import pyarrow.parquet as pq

from smeltery.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, table
from tests.support import bag

SOURCES = ["web"] * 600 + ["books"] * 250 + [None] * 100 + [""] * 52 + ["rare"]
ROWS = [(n, "text", source) for n, source in enumerate(SOURCES)]


def test_shards_and_shard_prefixes_preserve_source_proportions(spark, spark_at_scale):
    assignments = assign_shards(documents(spark_at_scale, ROWS), 8).collect()
    assert sorted(row.doc_id for row in assignments) == list(range(len(ROWS)))
    for shard in range(8):
        shard_rows = sorted(
            (row.slot, SOURCES[row.doc_id]) for row in assignments if row.shard == shard
        )
        assert [slot for slot, _ in shard_rows] in (list(range(125)), list(range(126)))
        for subset in (shard_rows, shard_rows[:60]):
            counts = Counter(source for _, source in subset)
            for source, total in Counter(SOURCES).items():
                assert abs(counts[source] - total * len(subset) / len(ROWS)) <= 2

    assert bag(assign_shards(documents(spark, ROWS[::-1]).coalesce(1), 8)) == bag(
        assignments
    )
    assert bag(assign_shards(documents(spark, ROWS), 8, seed=1)) != bag(assignments)


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "", "a"),
        (2, "x" * 10**6, "a"),
        *ROWS[3:20],
    ]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 4)
    shard_tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("shards/part-*"))
    ]
    assert sum(map(bag, shard_tables), Counter()) == bag(table(rows))
    assignments_df = assign_shards(documents(spark, rows), 4)
    assert bag(assignments_df) == bag(
        (doc_id, shard, slot)
        for shard, shard_table in enumerate(shard_tables)
        for slot, doc_id in enumerate(shard_table["doc_id"].to_pylist())
    )


def test_fewer_rows_than_shards(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
    assignments = assign_shards(documents(spark, ROWS[:3]), 8).collect()
    assert len({row.shard for row in assignments}) == 3 and {
        row.slot for row in assignments
    } == {0}
