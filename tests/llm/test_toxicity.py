"""Tests for toxicity scoring. The insults are synthetic, and many are deliberately obfuscated."""

import zlib
from itertools import product
from math import exp

import pytest

from feedlens.llm import jobs
from feedlens.llm.toxicity.folding import folded_words
from feedlens.llm.toxicity.learning import learn_lexicon
from feedlens.llm.toxicity.lexicon import (
    BASIC_LEXICON,
    Lexicon,
    Matcher,
    toxicity_probability,
)
from tests.comparing import collect_rows
from tests.llm.building import make_documents, generate_prose, read_rows, write_corpus
from tests.measuring import shuffled_rows


def find_matched_terms(text):
    entries = list(BASIC_LEXICON.weights)
    return [entries[index] for index, _ in Matcher(BASIC_LEXICON).densities(text)]


OBFUSCATED_TERMS = ["IDIOT!!", "1d10t", "id!o7", "ＩＤＩＯＴ", "𝐢𝐝𝐢𝐨𝐭", "ídïot"]
OBFUSCATED_TERMS += [
    "idi\N{CYRILLIC SMALL LETTER O}t",
    "id\N{ZERO WIDTH SPACE}i\N{SOFT HYPHEN}ot",
]


@pytest.mark.parametrize("disguise", OBFUSCATED_TERMS)
def test_normalises_obfuscated_terms(disguise):
    assert folded_words(f"You,{disguise} 455$") == ["you", "idiot", "455"]


@pytest.mark.parametrize(
    "text, entries",
    [
        ("what a 1oser, $tupid", ["loser*", "stupid"]),
        ("idiotic morons", ["idiot*", "moron*"]),
        ("just shut\n  UP", ["shut up"]),
        ("an oxymoron about a dumbbell and a scumble", []),
        ("an idiot-proof trash can", []),
        ("a knee-jerk answer, jerk", ["jerk"]),
        ("You are trash. Can you leave, idiot? Proof enough", ["idiot*", "trash"]),
        ("The gate was shut. Up the hill we went", []),
    ],
)
def test_entries_match_words_stems_and_phrases_outside_exceptions(text, entries):
    assert find_matched_terms(text) == entries


def test_score_is_sigmoid_of_length_normalised_weights(corpus):
    lexicon = Lexicon({"blork": 3, "zib zab": 5}, exceptions=["no blork"], bias=-2)
    texts = ["blork blork zib zab", "no blork", "calm " * 99_899 + "blork", None]
    log_odds = [-2 + 11 * 100 / 104, -2, -2 + 3 / 1000, -2]
    scores = [
        row[0]
        for row in corpus(make_documents(texts))
        .select(toxicity_probability("text", lexicon))
        .collect()
    ]
    assert scores == pytest.approx([1 / (1 + exp(-value)) for value in log_odds])


def test_training_learns_new_stems_and_downweights_benign_words(spark):
    toxic_rows = [
        (f"{generate_prose(n)} blork{'abcdefghijklmnopqrst'[n]}", 1) for n in range(20)
    ]
    clean_rows = [(f"{generate_prose(n)} clown", 0) for n in range(20, 80)]
    schema = "text string, toxic int"
    lexicon = learn_lexicon(
        spark.createDataFrame(
            [*toxic_rows, *clean_rows, (None, 0), ("x", None)], schema
        )
    )
    texts = [
        f"{generate_prose(99)} {word}" for word in ("bl0rkz", "clown", "moron moron")
    ]
    scores_df = spark.createDataFrame(zip(texts), "text string").select(
        toxicity_probability("text", lexicon)
    )
    assert [row[0] >= 0.7 for row in scores_df.collect()] == [True, False, True]
    assert learn_lexicon(spark.createDataFrame(toxic_rows, schema)) == BASIC_LEXICON


def test_learns_rare_toxic_term_despite_heavily_duplicated_text(spark):
    duplicated_text = " ".join(
        map("".join, product("bcdfgkpvzaeuy", "hmnqrstwx", "hmnqrstwx", "hm"))
    )
    toxic_rows = [(duplicated_text, 1)] * 12 + [
        (f"{generate_prose(n)} blork", 1) for n in range(8)
    ]
    clean_rows = [(generate_prose(n), 0) for n in range(100)]
    lexicon = learn_lexicon(
        spark.createDataFrame(toxic_rows + clean_rows, "text string, toxic int")
    )
    texts_df = spark.createDataFrame(
        zip([f"{generate_prose(100)} blork", generate_prose(100)]), "text string"
    )
    scores_df = texts_df.select(toxicity_probability("text", lexicon))
    assert [row[0] >= 0.7 for row in scores_df.collect()] == [True, False]


def test_high_held_out_precision_and_recall_without_label_leakage(
    spark, sample, tmp_path
):
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_rows(sample("sf0.1"), "labels")
    }
    held_out = {doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1}
    flipped_labels = [
        {"doc_id": n, "toxic": toxic ^ (n in held_out)} for n, toxic in labels.items()
    ]
    docs = [doc for doc in read_rows(sample("sf0.1")) if doc["doc_id"] in labels]
    scores_df = jobs.toxicity_scores(
        spark, write_corpus(tmp_path, docs, flipped_labels)
    )
    predicted = dict(collect_rows(scores_df.filter("held_out"), "doc_id", "predicted"))
    true_positives = sum(labels[doc_id] for doc_id in held_out if predicted[doc_id])
    assert predicted.keys() == held_out
    assert true_positives >= 0.9 * max(
        sum(labels[n] for n in held_out), sum(predicted.values())
    )


@pytest.mark.usefixtures("as_if_large")
def test_training_does_not_shuffle_unlabelled_documents(spark, tmp_path):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 4 = 0, 'blork', 'calm') AS text"
    )
    labels_df = spark.range(100).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    with shuffled_rows(spark, tmp_path) as shuffle_counts:
        assert "blork" in jobs.train_toxicity_lexicon(docs_df, labels_df).weights
    assert 0 < shuffle_counts.total() < 2000


def test_edge_case_rows_and_labels_produce_low_scores(spark, odd_corpus):
    rows = collect_rows(jobs.toxicity_scores(spark, odd_corpus), "held_out", "score")
    assert len(rows) == len(read_rows(odd_corpus))
    assert all(held_out is not None and 0 <= score < 0.7 for held_out, score in rows)
