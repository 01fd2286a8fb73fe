import re
from collections import Counter

import pytest

from feedlens.llm import duckdb_sql, jobs
from feedlens.llm.corpus import WORD_PATTERN
from feedlens.llm.mixing import MixConfig, apportion, apply_mix, plan_mix
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    assert_matches_sql,
    make_document,
    make_edge_case_documents,
    generate_prose,
    read_rows,
)


def reference_targets(sizes):
    """Allocate word targets by weight, capping sources at two epochs and redistributing the rest."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_each_source_meets_its_target(spark, any_corpus, odd_corpus):
    sizes = Counter()
    sampled_words = Counter()
    partial_doc_counts = Counter()
    for doc in read_rows(any_corpus):
        sizes[doc["source"]] += len(re.findall(WORD_PATTERN, doc["text"] or ""))
    targets = reference_targets(sizes)
    mix_df = jobs.source_mix(spark, any_corpus)
    rows = collect_rows(mix_df)
    for _, size, source_size, target, words, source in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= words <= 2 * size
        sampled_words[source] += words
        partial_doc_counts[source] += words not in (0, size, 2 * size)
    assert sampled_words == pytest.approx(targets, rel=0.01)
    assert (
        len(rows) == len(read_rows(any_corpus))
        and max(partial_doc_counts.values()) <= 1
    )
    if any_corpus != odd_corpus:
        sizes_df = mix_df.select("doc_id", "size", "source_size")
        assert_matches_sql(sizes_df, duckdb_sql.DOCUMENT_AND_SOURCE_SIZES, any_corpus)


def test_source_smaller_than_a_block_meets_its_target(corpus, spark, monkeypatch):
    # Force full-size blocks, as in a mix of billions of words.
    monkeypatch.setattr("feedlens.llm.mixing._MOST_SHRUNK_BLOCKS", 1)
    sources = ["big"] * 50 + ["small"]
    docs_df = corpus(
        [
            make_document(n, generate_prose(n, 400), source=source)
            for n, source in enumerate(sources)
        ]
    )
    weights_df = spark.createDataFrame(
        [("big", 1), ("small", 1)], "source string, weight int"
    )
    mix = plan_mix(docs_df, weights_df)

    assert collect_rows(mix.documents.groupBy("source").sum("taken")) == [
        ("big", 29_800),
        ("small", 800),
    ]
    blocks = collect_rows(mix.spans.groupBy("source", "block").sum("words"))
    assert blocks == [
        *(("big", n, 2048) for n in range(14)),
        ("big", 14, 1128),
        ("small", 0, 800),
    ]
    assert (
        collect_rows(apply_mix(docs_df, mix).filter("source = 'small'"), "doc_id")
        == [(50,)] * 2
    )


def test_quotas_match_sequential_sainte_lague_apportionment(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 240.0, "d": 7.0, "e": 0.1, None: 80.0}
    allocated, expected = Counter(), Counter()
    for block in range(95):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        expected[block // 10, next_source] += 1
    quotas_df = apportion(
        spark.createDataFrame(targets.items(), "source string, target double"), 95, 10
    )
    assert {
        (shard, source): blocks for shard, source, blocks, _ in collect_rows(quotas_df)
    } == expected


@pytest.mark.usefixtures("as_if_large")
def test_equal_sized_blocks_fill_quotas_deterministically_per_seed(corpus, spark):
    sources = ["big"] * 60 + ["small"] * 5 + ["unweighted"] * 15
    docs_df = corpus(
        [
            make_document(n, generate_prose(n, 400), source=source)
            for n, source in enumerate(sources)
        ]
    )
    weights_df = spark.createDataFrame(
        [("big", 1), ("small", 9)], "source string, weight int"
    )
    config = MixConfig(scale=0.5, block_words=32, blocks_per_shard=100)
    mix = plan_mix(docs_df, weights_df, config)

    quotas = [("big", 75), ("small", 25)]
    assert collect_rows(mix.quotas) == [
        (shard, *quota) for shard in range(5) for quota in quotas
    ]
    blocks = collect_rows(mix.spans.groupBy("shard", "source", "block").sum("words"))
    assert len(blocks) == 500 and {block[-1] for block in blocks} == {
        mix.block_words
    } == {32}
    mixed_df = apply_mix(docs_df, mix)
    copies = Counter(collect_rows(mixed_df, "source", "doc_id"))
    doc_counts = Counter((source, n) for (source, _), n in copies.items())
    assert doc_counts == {("big", 1): 30, ("small", 2): 5}
    assert mixed_df.dtypes == docs_df.dtypes

    assert_same_rows(
        mix.spans, plan_mix(docs_df.repartition(3), weights_df, config).spans
    )
    reseeded = plan_mix(docs_df, weights_df, MixConfig(scale=0.5, seed=1))
    assert set(collect_rows(reseeded.spans, "source", "doc_id")) != set(copies)


@pytest.mark.parametrize(
    "recipe", [MixConfig(scale=0.4, seed=3), MixConfig(scale=2.2, max_epochs=3)]
)
def test_documents_are_repeated_as_planned_without_shuffle(
    corpus, spark, configure, capsys, recipe
):
    configure(
        {"spark.feedlens.broadcastRows": 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    sources = ["web", "books", None]
    regular_docs = [
        make_document(100 + n, generate_prose(n, 900 + n), source=sources[n % 3])
        for n in range(90)
    ]
    docs_df = corpus(make_edge_case_documents() + regular_docs)
    weights_df = spark.createDataFrame(
        zip(sources, (5, 2, 1)), "source string, weight int"
    )
    mix = plan_mix(docs_df, weights_df, recipe)
    planned_copies = Counter()
    for doc_id, source, size, sampled_words in collect_rows(
        mix.documents, "doc_id", "source", "size", "taken"
    ):
        planned_copies[doc_id, source] += size and int(sampled_words / size + 0.5)
    mixed_df = apply_mix(docs_df, mix)
    assert Counter(collect_rows(mixed_df, "doc_id", "source")) == +planned_copies
    mixed_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
