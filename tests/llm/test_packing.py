import os
import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import jobs
from feedlens.llm.packing import layout
from feedlens.llm.packing.configurations import solve_configuration_lp
from feedlens.llm.packing.pieces import tokenize_and_split
from feedlens.llm.packing.sequences import (
    GROUPS,
    SMALL_PIECE_THRESHOLDS,
    assemble,
    pack,
)
from feedlens.llm.packing.tokens import Vocabulary, serialize_ids
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import make_documents, generate_prose, read_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(jobs.load_vocabulary().path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder():
    return jobs.load_vocabulary().encoder_factory()()


def assert_contiguous(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return sequence_lengths


def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, any_corpus, ids_of
):
    expected = Counter()
    for doc in read_rows(any_corpus):
        ids = [*ids_of(doc["text"]), 1]
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = np.array(ids[start : start + 4096], "<u4")
            expected[
                doc["doc_id"], piece_index, start, len(piece), zlib.crc32(piece)
            ] += 1
    packed_df = jobs.packed_pieces(spark, any_corpus)
    assert (
        Counter(
            collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        )
        == expected
    )
    sequence_lengths = assert_contiguous(packed_df, 4096)
    assert len(sequence_lengths) <= ceil(sum(sequence_lengths.values()) / 4096) + 1


FRAGMENTS = [
    *"aZéÉßíàÿ×.,!?-'<|>19 \t\n\x0b\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}Σİ猫🙂"
]
FRAGMENTS += ["'s", "'LL", "<|endoftext|>", "word"]


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, ids_of, texts):
    sliced = pa.array(["skipped words", *texts])[1:]
    assert word_encoder.encode(sliced) == [
        serialize_ids(ids_of(text)) for text in texts
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sequences_decode_to_original_documents(corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary(path, 50256, by_word=True).encoder_factory()
    texts = [generate_prose(seed, seed) for seed in range(20)]
    pieces_df = tokenize_and_split(
        corpus(make_documents(texts)), Vocabulary(path, 50256), 128
    )
    sequences_df = assemble(pack(pieces_df, 128))
    tokenizer, decoded = Tokenizer.from_file(path), {}
    for _, ids, doc_ids, offsets in collect_rows(sequences_df):
        parts = np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        decoded |= {
            doc_id: tokenizer.decode(part) for doc_id, part in zip(doc_ids, parts)
        }
    assert decoded == dict(enumerate(texts))


def test_pack_handles_skewed_lengths_and_column_name_collisions(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 40, 30) AS length",
        "'' offset",
        "7 rank",
    )
    packed_df = pack(pieces_df, 100)
    assert len(assert_contiguous(packed_df, 100)) == 1000 and set(
        collect_rows(packed_df, "rank")
    ) == {(7,)}
    assert_same_rows(packed_df, pack(pieces_df.repartition(7), 100))
    with pytest.raises(ValueError, match="1000 pieces"):
        pack(pieces_df, 39)


@pytest.mark.parametrize("copies", [2, 5])
def test_duplicate_pieces_are_packed_into_different_sequences(spark, copies):
    pieces_df = spark.range(600).selectExpr(
        f"id div {copies} AS doc_id", "0 AS piece", "10 AS length"
    )
    packed_df = pack(pieces_df, 100)
    assert len(assert_contiguous(packed_df, 100)) == 60
    assert len(set(collect_rows(packed_df, "doc_id", "sequence_id"))) == 600


def test_lengths_round_up_within_equal_sized_groups():
    groups = layout.round_up_in_groups({90: 1, 80: 3, 60: 1, 50: 1}, groups=3)
    assert {size: list(queue) for size, queue in groups.items()} == {
        90: [(90, 1), (80, 1)],
        80: [(80, 2)],
        60: [(60, 1), (50, 1)],
    }


def test_configuration_lp_improves_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    solution = solve_configuration_lp(
        np.array([*histogram]), np.array([*histogram.values()]), 100
    )
    assert sorted(size_indices for size_indices, _ in solution) == [
        [0, 2, 3],
        [1, 1, 3, 3],
    ]
    assert sum(run.sequences for run in layout.best_fit([], histogram, 100)) == 1100
    assert (
        sum(run.sequences for run in layout.build_layout(histogram, 100, 5, 0.2)) <= 901
    )


@given(
    st.lists(st.integers(1, 50), max_size=80), st.integers(1, 12), st.floats(0.05, 0.9)
)
@settings(deadline=None, database=None)
def test_layout_contains_exactly_the_input_pieces(
    lengths, groups, small_piece_threshold
):
    packed_counts = Counter()
    for run in layout.build_layout(Counter(lengths), 50, groups, small_piece_threshold):
        assert (
            0
            <= run.free
            == 50 - sum(length * copies for length, copies in run.content)
            < 50
        )
        for length, copies in run.content:
            packed_counts[length] += copies * run.sequences
    assert packed_counts == Counter(lengths)


@given(st.lists(st.integers(1, 50), max_size=80))
@settings(deadline=None, database=None)
def test_best_fit_on_runs_matches_per_piece_best_fit(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        if remaining := min(
            (remaining for remaining in free_capacities if remaining >= length),
            default=0,
        ):
            free_capacities.remove(remaining)
        free_capacities.append((remaining or 50) - length)
    runs = layout.best_fit([], Counter(lengths), 50)
    assert sorted(run.free for run in runs for _ in range(run.sequences)) == sorted(
        free_capacities
    )


def test_layout_stays_compact_for_billions_of_pieces():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**10 // (length + 300)) for length in range(1, 4097)
    }
    runs = layout.find_best_layout(histogram, 4096, GROUPS, SMALL_PIECE_THRESHOLDS)
    assert sum(len(run.content) for run in runs) < 50_000
    assert sum(run.sequences * run.free for run in runs) < 20 * sum(
        run.sequences for run in runs
    )
