import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_sample_rows
from tests.support import row_multiset
from touchline.llm import queries
from touchline.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    compute_shard_id,
    write_shards,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def reference_shard_assignments(doc_ids, num_shards):
    shard_sizes = Counter()
    for doc_id in sorted(doc_ids, key=lambda i: (i is not None, i)):
        shard = reference_jump_hash(doc_id or 0, num_shards)
        yield doc_id, shard, shard_sizes[shard]
        shard_sizes[shard] += 1


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = [0, -1, -(2**63), 2**63 - 1, *range(1, 3000, 7)]
    assert jump_hash(np.array(keys), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_shards_are_balanced():
    assert np.allclose(
        np.bincount(jump_hash(np.arange(400_000), 40)), 10_000, rtol=0.05
    )


@pytest.mark.parametrize("key", ["doc_id", "url"])
def test_adding_shards_moves_proportional_share_to_new_shards_only(spark, key):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('page-', id) AS url"
    )
    moved_count, min_new_shard = (
        find_shard_moves(docs_df, 40, 50, key)
        .agg(F.count("*"), F.min("new_shard"))
        .first()
    )
    assert moved_count == pytest.approx(4000, rel=0.05) and min_new_shard == 40


def test_hot_key_maps_to_one_shard_with_contiguous_slots(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS host"
    )
    sharded_rows = assign_shards(docs_df, 5, "host").collect()
    assert len({row.shard for row in sharded_rows if row.host == "hot"}) == 1
    for shard in range(5):
        slots = [row.slot for row in sorted(sharded_rows) if row.shard == shard]
        assert slots == list(range(len(slots)))


def test_edge_case_and_empty_tables(odd_docs, odd_rows, no_docs):
    sharded_df = assign_shards(odd_docs, 3)
    assert sharded_df.columns == odd_docs.columns
    expected = [
        (*assignment, "mine")
        for assignment in reference_shard_assignments(
            [row["doc_id"] for row in odd_rows], 3
        )
    ]
    assert row_multiset(
        sharded_df.select("doc_id", "shard", "slot", "line")
    ) == row_multiset(expected)
    assert assign_shards(no_docs, 3).collect() == []
    with pytest.raises(ValueError, match="positive"):
        compute_shard_id(odd_docs, 0)


def test_write_shards_preserves_all_rows(spark, odd_docs, odd_rows, tmp_path):
    write_shards(odd_docs, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assert row_multiset(written_df) == row_multiset(
        (row["doc_id"], row["text"], reference_jump_hash(row["doc_id"] or 0, 4))
        for row in odd_rows
    )


def test_shard_manifest_matches_reference(spark, larger_export):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows(larger_export)
    }
    assert row_multiset(queries.shard_manifest(spark, larger_export)) == row_multiset(
        (
            doc_id,
            len(texts[doc_id]) + 16,
            zlib.crc32(texts[doc_id]),
            "key",
            shard,
            slot,
            reference_jump_hash(doc_id, 41),
        )
        for doc_id, shard, slot in reference_shard_assignments(texts, 40)
    )
