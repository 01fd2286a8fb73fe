"""Near-duplicate detection by Hamming distance on 64-bit SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm.batches import iter_values
from feedlens.llm.corpus import key_documents, null_to_empty
from feedlens.llm.dedup.trie_join import ROWS_PER_TASK, find_near_duplicate_edges
from feedlens.operators.graph import connected_components
from feedlens.operators.joins import join_lookup, join_selective, join_sparse
from feedlens.sources.shared import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    tokens = text.lower().split()
    shifted_tokens = (
        tokens[offset:] for offset in range(min(shingle_words, len(tokens)))
    )
    shingles = map(b" ".join, zip(*shifted_tokens))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of all its shingles' XXH64 hashes.

    ASCII letters are lowercased, repeated shingles are counted, and tied bits are 0. A text shorter
    than one shingle is treated as a single shingle. Null, empty and blank texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(value, shingle_words) for value in iter_values(texts)
        )
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the ``fingerprint`` and group ``component_id`` for each ``doc_id, text`` row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's lowest ``doc_id``, or null if all its ids are null. Texts with
    no words form a regular group. Duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output. Fingerprints are deduplicated first, so exact duplicates add
    no search cost.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    )
    edges = materialize(
        find_near_duplicate_edges(nodes.select("node"), max_distance, rows_per_task)
    )
    connected_nodes = edges.select(
        F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    components = connected_components(connected_nodes, edges).select(
        "node", "component"
    )
    grouped_nodes = materialize(
        nodes.join(components.hint("merge"), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_ids = grouped_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    lookup = join_lookup(grouped_nodes, component_ids, ["component"]).select(
        "node", "component_id"
    )
    return join_lookup(fingerprints, lookup, ["node"]).select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the lowest ``doc_id`` is kept, with nulls ordered last. Ties, including duplicate
    rows, are broken by row content.
    """
    keyed_docs = key_documents(docs)
    texts = keyed_docs.select(F.col("key").alias("doc_id"), "row.text")
    duplicates = materialize(
        near_duplicate_groups(texts, shingle_words, max_distance)
        .groupBy(
            F.col("doc_id").alias("key"), F.expr("doc_id = component_id").alias("stays")
        )
        .count()
        .filter("NOT stays OR count > 1")
    )
    deduplicated = (
        join_selective(keyed_docs, duplicates.filter("stays").select("key"), ["key"])
        .groupBy("key")
        .agg(F.min_by("row", F.col("row").cast("string")).alias("row"))
    )
    unique_docs = join_sparse(
        keyed_docs, duplicates.select("key"), duplicates.count(), ["key"], "left_anti"
    )
    return unique_docs.union(deduplicated).select("row.*")
