"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log

import pytest
from pyspark.sql import functions as F

from feedlens.llm import jobs
from feedlens.llm.privacy.identifiers import Identifier
from feedlens.llm.privacy.sanitising import Policy, compute_disclosures, sanitise
from tests.comparing import collect_rows
from tests.llm.building import (
    make_documents,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    write_corpus,
)
from tests.measuring import shuffled_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    checksum = sum(
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_detected_identifiers_match_reference_patterns(spark, sample, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a_@.+- (1 0\n🙂é",
        "b@c.de",
        "10.0.255.7",
        "256.",
        "0007",
        "+49 30 1234",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "@x.y"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ]
    docs = [
        *read_rows(sample("sf0.001")),
        *make_edge_case_documents(),
        *make_documents(fuzzed_texts),
    ]
    expected = Counter()
    for doc in docs:
        spans = ",".join(reference_spans(doc["text"] or ""))
        counts = (spans.count(kind) for kind in REFERENCE_PATTERNS)
        expected[doc["doc_id"], *counts, sha256(spans.encode()).hexdigest(), spans] += 1
    rows = collect_rows(jobs.personal_data(spark, write_corpus(tmp_path, docs)))
    well_formed = (
        (*row[:-1], re.sub(",?(number|term):.*", "", row[-1])) for row in rows
    )
    assert Counter(well_formed) == expected


PII_TEXTS = [
    "Ask Quillfeather of the Zanzibar office at q@example.org today",
    "🙂 Mail Q@example.org, says QUILLFEATHER of the Zanzibar desk",
    "The office is shut today",
    *(f"the quiet desk of example org {n}" for n in range(13)),
]


def test_disclosure_is_mutual_information_over_information_content(corpus):
    disclosures_df = compute_disclosures(corpus(make_documents(PII_TEXTS)))
    counts = set(collect_rows(disclosures_df, "entity", "entity_docs", "joint_docs"))
    assert counts == {("email:q@example.org", 2, 2)}
    by_term = dict(collect_rows(disclosures_df, "term", "disclosure"))
    assert (by_term["quillfeather"], by_term["zan*"], by_term["the"]) == pytest.approx(
        (1, 1, 0)
    )
    assert by_term["qui*"] == pytest.approx(
        log((2 / 16) / (2 / 16 * 15 / 16)) / -log(2 / 16)
    )
    assert "office" not in by_term


@pytest.mark.parametrize("min_texts", [1, 3])
def test_cooccurrence_counts_match_brute_force(corpus, min_texts):
    rng = random.Random(min_texts)
    terms = [*(f"id{n}" for n in range(60)), *[f"w{n}" for n in range(12)] * 10]
    texts = rng.choices(
        [tuple(rng.choices(terms, k=rng.randrange(12))) for _ in range(80)], k=200
    )
    doc_frequency = Counter(term for text in texts for term in set(text))
    texts_by_pair = defaultdict(set)
    for text in texts:
        for entity in text:
            for term in text if entity.startswith("id") else ():
                texts_by_pair[entity, term].add(text)
    expected = sorted(
        (
            f"code:{entity}",
            term,
            doc_frequency[entity],
            doc_frequency[term],
            sum(map(texts.count, matching_texts)),
        )
        for (entity, term), matching_texts in texts_by_pair.items()
        if len(matching_texts) >= min_texts
    )
    identifiers = [Identifier("code", "id[0-9]+")]
    policy = Policy(identifiers, min_texts=min_texts, generalise=F.lower)
    disclosures_df = compute_disclosures(
        corpus(make_documents(map(" ".join, texts))), policy
    )
    assert expected and collect_rows(disclosures_df.drop("disclosure")) == expected


def test_terms_are_not_shuffled_for_duplicates_or_single_text_entities(
    spark, corpus, tmp_path
):
    texts = [
        f"{generate_prose(n)} u{n}@example.com {generate_prose(n + 1)}"
        for n in range(300)
    ]
    texts += [f"{generate_prose(0)} q@example.org"] * 300 + ["q@example.org"]
    with shuffled_rows(spark, tmp_path) as shuffle_counts:
        rows = collect_rows(
            compute_disclosures(corpus(make_documents(texts))), "entity", "joint_docs"
        )
    assert set(rows) == {("email:q@example.org", 301)}
    assert 0 < shuffle_counts.total() < 2 * len(texts)


@pytest.mark.usefixtures("as_if_large")
def test_quasi_identifiers_are_generalised_or_redacted(corpus, capsys):
    docs_df = corpus(make_documents(PII_TEXTS))
    sanitised_df = sanitise(docs_df)
    assert [text for _, text in collect_rows(sanitised_df, "doc_id", "text")] == [
        "Ask qui* of the [REDACTED] office at [EMAIL] today",
        "🙂 Mail [EMAIL], says qui* of the [REDACTED] desk",
        *PII_TEXTS[2:],
    ]
    assert sanitised_df.dtypes == docs_df.dtypes
    sanitised_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_quasi_identifier_is_masked_regardless_of_distance_from_entity(corpus):
    texts = [f"Quillfeather q@example.org {generate_prose(n)}" for n in range(6)]
    texts += [
        f"Quillfeather {generate_prose(n, 30)} q@example.org" for n in range(6, 10)
    ]
    sanitised_df = sanitise(
        corpus(make_documents(texts + ["the quiet desk and the door"] * 2000))
    )
    sanitised_texts = [
        text
        for _, text in collect_rows(
            sanitised_df.filter("doc_id < 10"), "doc_id", "text"
        )
    ]
    assert [text.split()[0] for text in sanitised_texts] == ["qui*"] * 10


def test_links_name_at_document_start_to_email_at_end(corpus):
    texts = [f"Quillfeather {generate_prose(n, 250)} q@example.org" for n in range(3)]
    docs_df = corpus(make_documents(texts + ["the quiet desk and the door"] * 50))
    name_disclosure_df = compute_disclosures(docs_df).filter("term = 'quillfeather'")
    assert collect_rows(
        name_disclosure_df, "joint_docs", "term_docs", "disclosure"
    ) == [(3, 3, 1)]
    assert collect_rows(sanitise(docs_df).filter("doc_id < 3"), "doc_id", "text") == [
        (n, f"qui* {generate_prose(n, 250)} [EMAIL]") for n in range(3)
    ]


def test_near_duplicates_count_as_one_text(corpus):
    bodies = [
        generate_prose(0, 600),
        f"{generate_prose(0, 590)} {generate_prose(1, 10)}",
        generate_prose(2, 5),
    ]
    texts = [f"Quillfeather {body} q@example.org" for body in bodies]
    docs_df = corpus(make_documents(texts + ["the quiet desk and the door"] * 50))
    assert collect_rows(sanitise(docs_df).filter("doc_id < 3"), "doc_id", "text") == [
        (n, f"qui* {body} [EMAIL]") for n, body in enumerate(bodies)
    ]


def test_supports_custom_identifiers_and_taxonomy(corpus):
    policy = Policy(
        [Identifier("illness", r"(?i)\bdragonpox\b")],
        generalise=lambda term: F.when(term.isin("wormwort", "mint"), "herb"),
    )
    texts = [
        "Dragonpox needs wormwort",
        "wormwort for dragonpox",
        *["mint for tea"] * 6,
    ]
    assert collect_rows(
        sanitise(corpus(make_documents(texts)), policy), "doc_id", "text"
    )[:3] == [
        (0, "[ILLNESS] needs herb"),
        (1, "herb for [ILLNESS]"),
        (2, "mint for tea"),
    ]


def test_sanitise_handles_overlapping_spans_duplicates_and_long_texts(corpus):
    filler = generate_prose(0, 300) + " 🙂 "
    cases = {
        None: None,
        "": "",
        "a 1.2.3.4@b.cd.9.9.9.9 z": "a [IP] z",
        "+1 202 555 0100,4111111111111111": "[PHONE],[CARD]",
        "at +1 (202) 555-0101 4111111111111111 or": "at [NUMBER] or",
        "+1 (202) 555-0102 10.0.0.1 up": "[NUMBER] up",
        "no 2024 4111111111111111 4111111111111111.": "no [NUMBER].",
        "Quillfeather is 9.8.7.6": "Quillfeather is [IP]",
        "".join(f"{filler}u{n}@example.com " for n in range(200)): f"{filler}[EMAIL] "
        * 200,
        "7" * 200_000 + " a" + ".b" * 50_000: "7" * 200_000 + " a" + ".b" * 50_000,
        "a@b" + ".c" * 50_000: "[EMAIL]",
    }
    sanitised_df = sanitise(corpus(make_documents(cases) * 2))
    assert collect_rows(sanitised_df, "doc_id", "text")[::2] == list(
        enumerate(cases.values())
    )
