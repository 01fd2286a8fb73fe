import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlens.llm import jobs
from feedlens.llm.corpus import WORD_PATTERN
from feedlens.llm.fingerprints import OrderMinHash, fingerprint_similarity
from tests.comparing import collect_rows
from tests.llm.building import generate_prose


def chained_hash(*parts):
    digest = 42
    for part in parts:
        digest = xxh64_intdigest(part, digest)
    return digest


def select_min_kmers(text, minhash):
    """Yield the lowest-hashing occurrence-indexed k-mers for each hash function, in text order."""
    tokens = [
        struct.pack("<Q", chained_hash(word.encode()))
        for word in re.findall(WORD_PATTERN, text)
    ]
    occurrences, kmer_hashes = Counter(), []
    for end in range(len(tokens)):
        kmer = (
            chained_hash(*reversed(tokens[max(end + 1 - minhash.k, 0) : end + 1]))
            >> 32
            << 32
        )
        parts = struct.pack("<Q", kmer), *(
            struct.pack("<i", n) for n in (occurrences[kmer], minhash.seed)
        )
        kmer_hashes.append(chained_hash(*parts) >> 32)
        occurrences[kmer] += 1
    for anchor in range(0, 2**32, 2**32 // minhash.hashes):
        by_hash = sorted(
            ((value - anchor) % 2**32, position)
            for position, value in enumerate(kmer_hashes)
        )
        yield [
            kmer_hashes[position]
            for position in sorted(p for _, p in by_hash[: minhash.tuple_size])
        ]


@pytest.fixture
def likenesses(spark):
    def compute_similarities(pairs, minhash=OrderMinHash()):
        pairs_df = spark.createDataFrame(
            [(n, *pair) for n, pair in enumerate(pairs)], ["n", "a", "b"]
        )
        fingerprints_df = pairs_df.withColumns(
            {name: minhash.fingerprint(name) for name in "ab"}
        )
        return [
            similarity
            for _, similarity in collect_rows(
                fingerprints_df.select("n", fingerprint_similarity("a", "b"))
            )
        ]

    return compute_similarities


@pytest.mark.parametrize("family", [OrderMinHash(), OrderMinHash(1, 3, 16, seed=7)])
def test_similarity_matches_reference(likenesses, family):
    text = generate_prose(0, 300)
    pairs = [
        (text, text[:1200] + generate_prose(1)),
        (text, text * 2),
        ("a b " * 40, "a b " * 25 + "c"),
    ]
    pairs += [("a", "a b"), ("b a", "a b"), ("", " "), ("", "a")]
    paired_sketches = (
        zip(select_min_kmers(a, family), select_min_kmers(b, family)) for a, b in pairs
    )
    expected = [
        sum(x == y for x, y in tuple_pairs) / family.hashes
        for tuple_pairs in paired_sketches
    ]
    assert likenesses(pairs, family) == expected


def test_similarity_decreases_with_more_edits(likenesses):
    words = generate_prose(0, 2000).split()
    variants = [
        ["x" if n % interval == 1 else w for n, w in enumerate(words)]
        for interval in (1, 100, 20, 4)
    ]
    no_edits, few_edits, many_edits, most_edits = likenesses(
        [(" ".join(words), " ".join(variant)) for variant in variants]
    )
    assert no_edits == 1 > few_edits > many_edits > most_edits == 0


def test_reordering_and_repetition_reduce_similarity_despite_same_kmers(likenesses):
    first = generate_prose(1, 1000)
    second = generate_prose(2, 1000)
    pairs = [(f"{first} {second}", f"{second} {first}"), (first, f"{first} {first}")]
    swapped, doubled = likenesses(pairs, OrderMinHash(hashes=512))
    assert (swapped, doubled) == pytest.approx((1 / 2, 1 / 4), abs=0.08)
    assert likenesses(pairs[:1], OrderMinHash(tuple_size=1))[0] > 0.95


def test_supports_character_level_tokens(likenesses):
    text = generate_prose(3, 200).replace(" ", "")
    assert 0.8 < likenesses([(text, text[:-20])], OrderMinHash(k=8, token="(?s)."))[0]


def test_fingerprints_edge_cases_without_python_udfs_or_shuffles(
    spark, odd_corpus, capsys
):
    result_df = jobs.document_fingerprints(spark, odd_corpus)
    fingerprints = dict(collect_rows(result_df))
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] != fingerprints[3]
    assert fingerprints[10] == fingerprints[11] != fingerprints[12]
    assert result_df.filter(~F.col("fingerprint").rlike("^[0-9a-f]{512}$")).isEmpty()
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
