"""End-to-end corpus pipeline tests. All insults and personal data are synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from feedlens.cli import discover_jobs
from feedlens.llm import jobs
from tests.comparing import collect_rows
from tests.llm.building import (
    make_document,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)

CLEAN_DOCUMENTS = [
    make_document(n, generate_prose(n, 300), source=f"site{n % 3}")
    for n in range(100, 130)
]
DIRTY_DOCUMENTS = [
    make_document(200, f"{generate_prose(200)} you 1diot, you moron"),
    make_document(201, CLEAN_DOCUMENTS[0]["text"].upper()),
    make_document(202, f"{generate_prose(202)} call +1 (202) 555-0100"),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the input DataFrame followed by each stage's output."""
    data_dir = write_corpus(
        tmp_path_factory.mktemp("planted"),
        make_edge_case_documents() + CLEAN_DOCUMENTS + DIRTY_DOCUMENTS,
    )
    corpus_pipeline.run(spark, data_dir, work_dir=f"{data_dir}/stages")
    paths = [
        "documents.parquet",
        *(f"stages/{name}" for name, _ in corpus_pipeline.STAGES),
    ]
    return [spark.read.parquet(f"{data_dir}/{path}") for path in paths]


def test_all_stages_except_last_preserve_input_schema(results):
    assert [df.dtypes for df in results[1:-1]] == [results[0].dtypes] * 4


def test_only_the_toxic_document_is_rejected(results):
    assert collect_rows(results[0].exceptAll(results[1]), "doc_id") == [(200,)]


def test_removes_duplicates_and_keeps_clean_documents(results):
    deduplicated_rows = collect_rows(
        results[2].filter("doc_id BETWEEN 10 AND 300"), "doc_id"
    )
    assert [doc_id for (doc_id,) in deduplicated_rows] == [
        10,
        20,
        21,
        21,
        *range(100, 130),
        202,
    ]


def test_only_personal_data_is_redacted(results):
    changed_rows = collect_rows(
        results[3].exceptAll(results[2]), "doc_id", "text", "n_chars"
    )
    expected_texts = {
        20: f"{generate_prose(3)} [EMAIL]",
        202: f"{generate_prose(202)} call [PHONE]",
    }
    assert changed_rows == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert results[3].count() == results[2].count()


def test_mix_repeats_whole_documents_and_every_copy_is_packed(results):
    sanitised_counts, mixed_counts = (
        Counter(collect_rows(df, "doc_id", "text")) for df in results[3:5]
    )
    assert mixed_counts.keys() < sanitised_counts.keys() and set(
        mixed_counts.values()
    ) == {1, 2}
    assert collect_rows(results[5].filter("piece = 0"), "doc_id") == collect_rows(
        results[4], "doc_id"
    )
    assert (
        results[5]
        .filter("length(ids) != 4 * length OR offset + length > 4096")
        .isEmpty()
    )


def test_jobs_return_no_rows_for_empty_input(spark, empty_corpus):
    all_jobs = [corpus_pipeline.run, *discover_jobs(jobs).values()]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda job: job(spark, empty_corpus).collect(), all_jobs)
        )
