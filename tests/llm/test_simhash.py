import random

import numpy as np
import pytest
import xxhash

from pollhouse.llm import jobs
from pollhouse.llm.anchors import find_near_duplicate_edges
from pollhouse.llm.simhash import drop_near_duplicates
from pollhouse.session import scratch_tables
from tests.llm.corpus import ascii_lower, documents, generate_text, split_words
from tests.support import assert_same_rows, create_df, collect_sorted_tuples


def compute_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def test_simhash_groups_matches_brute_force(spark, corpus):
    rows = [(doc_id, compute_simhash(text)) for doc_id, text in corpus.rows]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = groups(fingerprints, find_near_duplicate_pairs(fingerprints, 4))
    rows_with_id = [row for row in rows if row[0] is not None]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(
                (
                    other_id
                    for other_id, other_fingerprint in rows_with_id
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        }
        for doc_id, fingerprint in rows
    ]
    assert_same_rows(jobs.simhash_groups(spark, corpus.folder), expected)


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 4096), (4, 8), (3, 8), (0, 8)])
def test_connected_components_match_brute_force_across_tile_sizes(
    spark, distance, tile_size
):
    rng = random.Random(8)

    def flip_random_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centres = [rng.getrandbits(64) for _ in range(400)]
    dense_cluster = [flip_random_bits(centres[0], 6, range(32, 64)) for _ in range(150)]
    neighbours = [
        flip_random_bits(value, rng.randint(3, 5)) for value in centres + dense_cluster
    ]
    fingerprints = {value - 2**63 for value in centres + dense_cluster + neighbours}
    with scratch_tables(spark, "test") as store:
        edges = collect_sorted_tuples(
            find_near_duplicate_edges(
                create_df(spark, "fingerprint bigint", zip(fingerprints)),
                distance,
                store,
                tile_size,
            )
        )
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    rng = random.Random(9)
    long_text = generate_text(rng, 3000)
    other_text = generate_text(rng, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (9, long_text.capitalize()),
        (7, other_text),
        (7, other_text),
        (8, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).selectExpr("*", "1 AS copy", "2 AS fingerprint")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "copy", "fingerprint") == [
        (3, 1, 2),
        (6, 1, 2),
        (7, 1, 2),
    ]
