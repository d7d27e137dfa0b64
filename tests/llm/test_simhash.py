import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    make_document,
    create_documents_df,
    generate_prose,
    read_sample_rows,
)
from tests.support import row_multiset
from touchline.llm import queries, simhash
from touchline.llm.components import connected_components
from touchline.llm.simhash import (
    HammingCode,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from touchline.session import staging


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def reference_duplicate_groups(rows):
    fingerprints = [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    distinct_fingerprints = {bits for _, bits in fingerprints}
    components = reference_components(
        distinct_fingerprints,
        (
            (a, b)
            for a, b in combinations(distinct_fingerprints, 2)
            if (a ^ b).bit_count() <= 2
        ),
    )
    return [
        (
            doc_id,
            bits,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in components[bits] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize(
    "check_bits, distance", [(5, 2), (6, 2), (3, 2), (5, 3), (5, 0)]
)
def test_finds_each_pair_within_hamming_distance_exactly_once(
    spark, check_bits, distance
):
    rng = random.Random(check_bits)
    base_fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(12))]
    # The hard-coded bit positions are the ones that overlap when a fingerprint is folded.
    flip_positions = [
        [0, 31, 62, 63, *rng.sample(range(1, 31), 4)] for _ in base_fingerprints
    ]
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(positions, rng.randint(0, 4)))
        for base, positions in zip(base_fingerprints, flip_positions)
        for _ in range(25)
    }
    pairs = combinations(fingerprints, 2)
    expected = [
        sorted(map(signed, pair))
        for pair in pairs
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(signed(bits),) for bits in fingerprints], "fingerprint bigint"
    )
    assert row_multiset(
        find_near_duplicate_pairs(fingerprints_df, distance, HammingCode(check_bits))
    ) == row_multiset(expected)


@pytest.mark.parametrize("fingerprints", [0, 10**6, 2**33, 2**33 + 1, 10**12])
def test_average_bucket_size_is_bounded_at_any_scale(fingerprints):
    code = HammingCode.for_size(fingerprints)
    assert fingerprints / 2 ** (code.length - code.check_bits) <= 128


def test_finds_connected_components_across_many_small_tasks(spark):
    rng = random.Random(5)
    nodes = [signed(rng.getrandbits(64)) for _ in range(500)]
    star_edges = ((nodes[200], leaf) for leaf in nodes[201:400])
    edges = [*pairwise(nodes[:200]), *star_edges, *zip(nodes[400::2], nodes[401::2])]
    expected = reference_components(nodes, edges)
    with staging(spark) as stage:
        labels = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), stage, 100
            ).collect()
        )
    assert all(
        {other for other in labels if labels[other] == labels[node]} == expected[node]
        for node in nodes
    )


def test_fingerprint_is_independent_of_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK_SIZE", 4)
    for text in [
        generate_prose(1),
        "Longword",
        "Longword\tanother   ",
        "three long words",
        "      ",
    ]:
        assert simhash._simhash(text.encode(), 3) == signed(reference_fingerprint(text))


def test_removes_exact_and_near_duplicates(spark):
    long_text = generate_prose(1, 6000)
    rows = [
        make_document(50, long_text),
        make_document(20, long_text + " coda"),
        make_document(70, "\n".join(long_text.replace("B", "b").split())),
    ]
    rows += [
        *(make_document(100 + n, generate_prose(2)) for n in range(300)),
        make_document(5, generate_prose(3)),
    ]
    assert row_multiset(
        drop_near_duplicates(create_documents_df(spark, rows)).select("doc_id")
    ) == row_multiset([(5,), (20,), (100,)])


def test_edge_case_tables(odd_docs, odd_rows):
    expected = [
        (doc_id, signed(bits), min_doc_id)
        for doc_id, bits, min_doc_id in reference_duplicate_groups(odd_rows)
    ]
    assert row_multiset(find_near_duplicate_groups(odd_docs)) == row_multiset(expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = [1, 4, 5, 6, 7, 8, 9, -(2**63), 2**63 - 1, None, None]
    assert row_multiset(
        deduplicated_df.select("doc_id", "component_id")
    ) == row_multiset((doc_id, "mine") for doc_id in expected_ids)


def test_empty_tables(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_simhash_report_matches_brute_force_reference(spark, larger_export):
    expected = [
        (doc_id, f"{bits:016x}", min_doc_id)
        for doc_id, bits, min_doc_id in reference_duplicate_groups(
            read_sample_rows(larger_export)
        )
    ]
    assert row_multiset(queries.simhash_groups(spark, larger_export)) == row_multiset(
        expected
    )
