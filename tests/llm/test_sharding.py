import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rxmart.llm.sharding import assign_shards, write_shards
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, create_docs_df, generate_text


def loads(sharded_df):
    return dict(sharded_df.groupBy("shard").sum("size").collect())


@pytest.mark.parametrize("shards", [1, 7])
def test_low_resolution_search_finds_minimum_shard_capacity(spark, shards):
    rng = random.Random(shards)
    texts = [f"{n} " * int(rng.paretovariate(1.2) * 5) for n in range(150)]
    ordered_sizes = [len(text) + 1 for text in sorted(texts, key=brute_force.sha256)]
    sharded_df = assign_shards(
        create_docs_df(spark, list(enumerate(texts))), shards, resolution=3
    )
    assert max(loads(sharded_df).values()) == brute_force.minimax_load(
        ordered_sizes, shards
    )


def test_isolates_hot_group_and_balances_remaining_shards(spark):
    docs = [(n, generate_text(0 if n % 3 == 0 else n, 10)) for n in range(3000)]
    sharded_df = assign_shards(create_docs_df(spark, docs), shards=8)
    rows = sharded_df.collect()
    (hot_shard,) = {row.shard for row in rows if row.doc_id % 3 == 0}
    assert sorted(row.slot for row in rows if row.shard == hot_shard) == list(
        range(1000)
    )
    other_loads = sorted(
        load for shard, load in loads(sharded_df).items() if shard != hot_shard
    )
    assert len(other_loads) == 7 and other_loads[-1] <= sum(other_loads) / 6
    assert_rows_equal(
        assign_shards(create_docs_df(spark, docs[::-1]).repartition(5), shards=8),
        map(tuple, rows),
    )


def test_written_shards_contain_all_documents_in_slot_order(spark, tmp_path):
    docs = [(doc_id, generate_text(doc_id % 40, 8)) for doc_id in range(60)]
    write_shards(
        assign_shards(create_docs_df(spark, docs), shards=3), str(tmp_path / "out")
    )
    written_docs = Counter()
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_docs.update((row["doc_id"], row["text"]) for row in rows)
    assert written_docs == Counter(docs)


@pytest.mark.parametrize("groups", [17, 40])
def test_few_equal_sized_groups_leave_no_shard_empty(spark, groups):
    sizes = loads(
        assign_shards(create_docs_df(spark, [(n, f"{n:09d}") for n in range(groups)]))
    ).values()
    assert len(sizes) == 16 and max(sizes) == 10 * -(-groups // 16)
