import random
import sys
import tracemalloc
import zlib
from collections import Counter

import pytest
import regex

from feedlens.llm import jobs
from feedlens.llm.language import count_ngrams, identify_language, learn_profiles
from tests.comparing import collect_rows
from tests.llm.building import (
    make_document,
    make_documents,
    make_edge_case_documents,
    read_rows,
    write_corpus,
)

EXAMPLES = {
    "en": "The weather in the north of the country was worse than they thought.",
    "de": "Das Wetter im Norden des Landes war schlechter, als sie dachten.",
    "ru": "Погода на севере страны оказалась хуже, чем они думали.",
}


def reference_ngram_counts(text):
    padded_words = [
        f" {word} " for word in regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())
    ]
    counts = Counter(
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return counts


def reference_profile(text, size):
    counts = reference_ngram_counts(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def out_of_place_distance(doc_profile, lang_profile, size):
    return sum(
        abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
        for rank, ngram in enumerate(doc_profile)
    )


def reference_prediction(text, profiles, size):
    if not (doc_profile := reference_profile(text or "", size)):
        return "und", 0
    distances = sorted(
        (out_of_place_distance(doc_profile, lang_profile, size), lang)
        for lang, lang_profile in profiles.items()
    )
    (best, lang), (second_best, _) = [*distances, (len(doc_profile) * size, None)][:2]
    return lang, (second_best - best) / max(second_best, 1)


def spelled(ngram):
    return "".join(chr(ngram >> shift & 0x1FFFFF) for shift in (42, 21, 0)).lstrip("\0")


def count_decoded_ngrams(text):
    ngrams, counts = count_ngrams(text)
    return dict(zip(map(spelled, ngrams.tolist()), counts.tolist()))


def generate_random_texts(count):
    """Generate random texts from special-casing letters, combining marks, digits and separators."""
    rng = random.Random(1)
    characters = "abAİΣßǅ猫𝒜क\u093f\u0301\u20dd  .'_7²🙂\0\n"
    return ["".join(rng.choices(characters, k=rng.randrange(12))) for _ in range(count)]


def measure_peak_bytes(func):
    """Return the peak memory usage of ``func`` in bytes, measured after a warm-up call."""
    func()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tokenizes_letters_and_combining_marks_in_any_script():
    all_characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
    )
    for text in [
        all_characters,
        "",
        "a",
        "\u0301a",
        "7\u0301\u0301",
        "ΟΔΟΣ",
        *generate_random_texts(2000),
    ]:
        assert count_decoded_ngrams(text) == reference_ngram_counts(text)


def test_count_ngrams_uses_bounded_memory_per_character():
    text = "на юг " * 50_000
    assert measure_peak_bytes(lambda: count_ngrams(text)) < 45 * len(text)


def test_profiles_and_predictions_match_reference_on_edge_cases(corpus):
    size = 60
    records = make_edge_case_documents() + make_documents(generate_random_texts(300))
    docs_df = corpus(records)
    expected_profiles = {
        lang: reference_profile(
            " ".join(d["text"] or "" for d in records if d["lang"] == lang), size
        )
        for lang in ("de", "en")
    }
    profiles_df = learn_profiles(docs_df, size)
    assert {
        (lang, rank, spelled(ngram)) for lang, ngram, rank in profiles_df.collect()
    } == {
        (lang, *entry)
        for lang, profile in expected_profiles.items()
        for entry in enumerate(profile)
    }
    rows = docs_df.select(identify_language("text", profiles_df, size)).collect()
    expected = [
        reference_prediction(record["text"], expected_profiles, size)
        for record in records
    ]
    assert [tuple(prediction) for (prediction,) in rows] == expected


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_prediction_is_independent_of_other_rows_in_batch(
    corpus, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    texts = [
        None,
        "a",
        "a",
        "",
        "a",
        "\u0301a",
        "ΟΔΟΣ",
        "Σ",
        "a b " * 70_000 + "the " * 5000,
    ]
    size, texts = 60, [*texts, *generate_random_texts(300), "42", None]
    train_df = corpus(
        [make_document(0, text, lang=lang) for lang, text in EXAMPLES.items()]
    )
    prediction_col = identify_language("text", learn_profiles(train_df, size), size)
    rows = corpus(make_documents(texts)).coalesce(1).select(prediction_col).collect()
    profiles = {lang: reference_profile(text, size) for lang, text in EXAMPLES.items()}
    assert [tuple(prediction) for (prediction,) in rows] == [
        reference_prediction(t, profiles, size) for t in texts
    ]


def test_predictions_use_out_of_place_distance(corpus):
    size = 60
    texts = ["they went north", "WAS SIE DACHTEN", "на юге 42", "the Wetter", "猫"]
    train_df = corpus(
        [make_document(0, text, lang=lang) for lang, text in EXAMPLES.items()]
    )
    prediction_col = identify_language("text", learn_profiles(train_df, size), size)
    for text, (prediction,) in zip(
        texts, corpus(make_documents(texts)).select(prediction_col).collect()
    ):
        (best, lang), (second_best, _), _ = sorted(
            (
                out_of_place_distance(
                    reference_profile(text, size),
                    reference_profile(example, size),
                    size,
                ),
                lang,
            )
            for lang, example in EXAMPLES.items()
        )
        assert tuple(prediction) == (lang, pytest.approx(1 - best / second_best))


def test_classifies_held_out_documents_with_masked_labels(spark, sample, tmp_path):
    docs = read_rows(sample("sf0.01"))
    held_out_labels = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    masked_docs = [
        doc | {"lang": "xx"} if doc["doc_id"] in held_out_labels else doc
        for doc in docs
    ]
    rows = collect_rows(
        jobs.document_languages(spark, write_corpus(tmp_path, masked_docs)).filter(
            "held_out"
        )
    )
    assert [row[0] for row in rows] == sorted(held_out_labels)
    assert sum(
        lang == held_out_labels[doc_id] for doc_id, _, lang, _ in rows
    ) >= 0.99 * len(held_out_labels)


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus):
    rows = collect_rows(
        jobs.document_languages(spark, odd_corpus), "doc_id", "lang_pred", "score"
    )
    assert [row for row in rows if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (0, 1, 2, 6, None)
    ]
    assert len(rows) == len(read_rows(odd_corpus)) and all(
        0 <= row[2] <= 1 for row in rows
    )


def test_language_is_undetermined_without_training_labels(corpus):
    docs_df = corpus([make_document(0, "some words", lang=None)])
    prediction_col = identify_language("text", learn_profiles(docs_df))
    assert tuple(docs_df.select(prediction_col).first()[0]) == ("und", 0)
