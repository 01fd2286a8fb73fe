import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feedlens.llm import jobs
from feedlens.llm.corpus import WORD_PATTERN
from feedlens.llm.dedup.simhash import drop_near_duplicates
from feedlens.llm.dedup.trie_join import find_near_duplicate_edges
from tests.comparing import collect_rows
from tests.llm.building import (
    make_document,
    make_edge_case_documents,
    generate_prose,
    read_rows,
)


def reference_simhash(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance):
    values = np.array(sorted(set(fingerprints)), np.uint64)
    pair_indices = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return values[pair_indices].tolist()


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def test_groups_match_all_pairs_comparison(spark, any_corpus):
    doc_fingerprints = [
        (doc["doc_id"], reference_simhash(doc["text"])) for doc in read_rows(any_corpus)
    ]
    fingerprints = [value for _, value in doc_fingerprints]
    components = reference_components(fingerprints, find_near_pairs(fingerprints, 4))
    group_ids = {}
    for doc_id, value in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        group_ids.setdefault(components[value], doc_id)
    expected = [
        (doc_id, f"{value:016x}", group_ids.get(components[value]))
        for doc_id, value in doc_fingerprints
    ]
    assert Counter(collect_rows(jobs.simhash_groups(spark, any_corpus))) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "distance, task_rows", [(4, 20_000), (4, 120), (7, 20_000), (0, 2)]
)
def test_trie_join_connected_components_match_brute_force(spark, distance, task_rows):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(600))]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, distance + n % 2)
            for n, centre in enumerate(centres)
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[2], rng.randint(1, 9), range(0, 64, 3))
        for _ in range(700)
    }
    signed_fingerprints = (
        np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(zip(signed_fingerprints), "node long"),
        distance,
        task_rows,
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in collect_rows(edges_df)]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_exactly_one_row_per_group(corpus):
    long_text = generate_prose(9, 5000)
    docs_df = corpus(
        [
            *make_edge_case_documents(),
            make_document(31, long_text),
            make_document(30, f"{long_text} and one more"),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_rows(deduplicated_df, "doc_id")] == [
        *[-(2**63), 0, 3, 4, 5, 6, 7, 8, 9, 10, 20, 21, 21, 30, 2**63 - 1],
        None,
    ]
