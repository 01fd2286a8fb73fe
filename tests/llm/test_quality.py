import re

import pytest

from feedlens.llm import duckdb_sql, jobs
from feedlens.llm.quality import QualityRule, quality_report
from tests.comparing import collect_rows
from tests.llm.building import (
    assert_matches_sql,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    read_rows,
    write_corpus,
)

GOOD_TEXT = generate_prose(0, 80)
WORDS = GOOD_TEXT.split()

# Each synthetic text is designed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "n_words": " ".join(WORDS[:9]),
    "mean_word_length": f"{GOOD_TEXT} {'x' * 900}",
    "symbols_per_word": GOOD_TEXT.replace(" ", "# ", 9),
    "letter_share": " ".join([*WORDS, *(f"{n:08}" for n in range(60))]),
    "capital_share": GOOD_TEXT.upper(),
    "stop_word_share": GOOD_TEXT.replace("the", "thy").replace("and", "end"),
    "repeated_word_share": " ".join([*WORDS, *WORDS[:12]]),
    "doubled_word_share": " ".join(f"{word} {word}" for word in WORDS[:6]),
    "repeated_line_share": f"ok\n{GOOD_TEXT}\nok\nok",
    "bullet_line_share": f"- {GOOD_TEXT}\n• and so on",
    "ellipsis_line_share": f"{GOOD_TEXT}...\nand so on",
}


@pytest.fixture
def broken_rules(corpus):
    def get_failed_rules(texts, **options):
        reports_df = corpus(make_documents(texts)).select(
            quality_report("text", **options)
        )
        return [row[0].broken for row in reports_df.collect()]

    return get_failed_rules


def test_each_rule_flags_only_its_own_violation(broken_rules):
    assert broken_rules([GOOD_TEXT, *FAILING_TEXT_BY_RULE.values()]) == [
        [],
        *([name] for name in FAILING_TEXT_BY_RULE),
    ]


def test_thresholds_are_inclusive_and_null_is_treated_as_empty(broken_rules):
    texts = [" ".join(WORDS[:10]), GOOD_TEXT.replace(" ", "# ", 8), None, ""]
    assert broken_rules(texts) == [[], [], ["n_words"], ["n_words"]]


def test_supports_custom_rules_and_rejects_unknown_measures(broken_rules):
    rules = [QualityRule("stop_word_share", least=0.5, from_words=2)]
    violations = broken_rules(
        ["kot", "kot i", "kot pies"], rules=rules, stop_words=["i"]
    )
    assert violations == [[], [], ["stop_word_share"]]
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("beauty")


def test_text_counts_match_reference_sql(spark, sample, tmp_path):
    texts = [
        doc["text"]
        for doc in (*read_rows(sample("sf0.001")), *make_edge_case_documents())
    ]
    texts += [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "x\n\n \n \nx\r\nx\n x",
    ]
    data_dir = write_corpus(tmp_path, make_documents(texts))
    counts_df = jobs.quality_verdicts(spark, data_dir).drop("kept", "broken_rules")
    assert_matches_sql(counts_df, duckdb_sql.TEXT_COUNTS, data_dir)


def test_verdicts_match_labels_without_udf_or_shuffle(spark, sample, capsys):
    verdicts_df = jobs.quality_verdicts(spark, sample("sf0.01"))
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_rows(sample("sf0.01"), "labels")
    }
    for doc_id, base_failed, is_kept in collect_rows(
        verdicts_df, "doc_id", "base_failed", "kept"
    ):
        assert is_kept == (not base_failed and labels.get(doc_id, is_kept))
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_duplicate_rows_and_null_ids_each_get_a_verdict(spark, odd_corpus):
    passing_rows = collect_rows(
        jobs.quality_verdicts(spark, odd_corpus).filter("kept"), "doc_id"
    )
    assert passing_rows.count((20,)) == 3 and passing_rows.count((None,)) == 2
