from collections import defaultdict

import pytest

from briefsmith.errors import TooManyRowsError
from briefsmith.llm import queries, sharding
from tests.helpers import in_order, collect_sorted_rows
from tests.llm.cases import documents, make_edge_case_rows, load_sample_documents


def reference_buckets(rows, max_bytes, prefix=""):
    """Split oversized buckets of (hash bits, size) rows bit by bit. Return row counts by prefix."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({bits for bits, _ in rows}) == 1
    ):
        return {prefix: len(rows)}
    child_buckets = (
        reference_buckets(
            [row for row in rows if row[0][len(prefix)] == bit], max_bytes, prefix + bit
        )
        for bit in "01"
    )
    return next(child_buckets) | next(child_buckets)


def test_only_oversized_buckets_are_split_even_under_a_hot_key(spark):
    rows = [(n if n % 3 else 0, f"{n:04}" * (n % 40)) for n in range(600)]
    docs_df = documents(
        spark, [*rows, *make_edge_case_rows(), *[(77, "same row")] * 400]
    )
    directory = sharding.plan_shards(docs_df, shard_bytes=2000)
    sharded_rows = docs_df.select(
        sharding.row_hash("doc_id"), "text", directory.shard()
    ).collect()
    hashed_rows = [
        (f"{bits:062b}", len((text or "").encode())) for bits, text, _ in sharded_rows
    ]
    assert {
        shard.prefix: shard.n_rows for shard in directory.shards
    } == reference_buckets(hashed_rows, 2000)
    prefixes = [directory.shards[shard_id].prefix for *_, shard_id in sharded_rows]
    assert all(
        bits.startswith(prefix) for (bits, _), prefix in zip(hashed_rows, prefixes)
    )
    assert sorted(shard.n_rows for shard in directory.shards if shard.oversized) == [
        1,
        1,
        400,
    ]
    assert len(directory.levels) > 1


def test_adding_rows_only_splits_existing_shards(spark):
    def get_shard_prefixes(n_rows):
        docs_df = documents(spark, [(n, "x" * 50) for n in range(n_rows)])
        return [shard.prefix for shard in sharding.plan_shards(docs_df, 1000).shards]

    before = get_shard_prefixes(300)
    after = get_shard_prefixes(330)
    assert all(prefix.startswith(tuple(before)) for prefix in after)
    assert len(set(before) & set(after)) > len(before) / 2


def test_written_shards_contain_all_rows_and_match_the_directory(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    rows_df, shards_df = sharding.write_shards(docs_df, tmp_path, shard_bytes=2000)
    assert collect_sorted_rows(rows_df.drop("shard")) == collect_sorted_rows(
        docs_df.drop("shard")
    )
    sizes_by_shard = defaultdict(list)
    for shard, text in collect_sorted_rows(rows_df, "shard", "text"):
        sizes_by_shard[shard].append(len((text or "").encode()))
    entries = collect_sorted_rows(
        shards_df.filter("n_rows > 0"), "shard", "n_rows", "n_bytes", "oversized"
    )
    assert entries == [
        (shard, len(sizes), sum(sizes), sum(sizes) > 2000)
        for shard, sizes in sizes_by_shard.items()
    ]
    assert len(list(tmp_path.glob("rows/shard=*/part-*"))) == len(entries)


def test_empty_table_has_one_empty_shard(spark, tmp_path):
    rows_df, shards_df = sharding.write_shards(documents(spark, []), tmp_path)
    assert rows_df.collect() == [] and collect_sorted_rows(shards_df) == [
        (0, "", 0, 0, False)
    ]


def test_plan_shards_raises_when_directory_exceeds_slot_limit(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MOST_SLOTS", 64)
    with pytest.raises(TooManyRowsError):
        sharding.plan_shards(
            documents(spark, [(n, "xx") for n in range(200)]), shard_bytes=2
        )


def test_each_sample_document_is_sharded_exactly_once(spark, sample_dir):
    sharded_rows = collect_sorted_rows(
        queries.shard_documents(spark, sample_dir), "doc_id", "n_bytes"
    )
    assert sharded_rows == in_order(
        (doc_id, len(text.encode()))
        for doc_id, text in load_sample_documents(sample_dir)
    )
