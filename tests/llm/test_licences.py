import re

import pytest

from feedlens.llm import jobs
from feedlens.llm.licences.scanning import detect_licences
from feedlens.llm.licences.training import load_builtin_notices, train_licence_model
from tests.comparing import collect_rows
from tests.llm.building import (
    make_documents,
    make_edge_case_documents,
    generate_prose,
    read_rows,
)

# None of these texts appears in the training set.
HELD_OUT_EXAMPLES = {
    "This tool is made available under the MIT licence.": "mit",
    "// Licensed to you under the Apache License, Version 2.0 (the License).": "apache",
    "The program comes under the GNU General Public License, version 2.": "gpl",
    "See the GNU Lesser General Public License for more details.": "lgpl",
    "Our server is covered by the GNU Affero General Public License v3.": "agpl",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
    "Photo: Ann Example, licensed under CC BY-NC 2.0": "cc-by-nc",
    "An open access article under the Creative Commons Attribution License.": "cc-by",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Redistribution and use in source and\nbinary forms, with or without\nmodification, are "
    "permitted.": "bsd",
    "Licensed under the Example Corporation Community License.": None,
    "My cousin went to MIT.": None,
    "The general public was not told that Apache scouts had seen a gnu.": None,
    "We reserved a table and talked about voting rights.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(load_builtin_notices(spark))


@pytest.fixture
def findings(corpus, model):
    def scan(docs):
        rows = corpus(docs).select(detect_licences("text", model)).collect()
        return [row[0] for row in rows]

    return scan


def test_confirms_held_out_notices_without_false_positives(findings):
    confirmed = [
        [f.family for f in doc_findings if f.confirmed]
        for doc_findings in findings(make_documents(HELD_OUT_EXAMPLES))
    ]
    assert dict(zip(HELD_OUT_EXAMPLES, confirmed)) == {
        t: [f] if f else [] for t, f in HELD_OUT_EXAMPLES.items()
    }


def test_classifies_each_paragraph_of_long_text_independently(findings):
    lines = [
        "Released under the MIT License.",
        *(f"{generate_prose(n)}." for n in range(999)),
    ]
    (doc_findings,) = findings(
        make_documents(["\n".join([*lines, "", "All rights reserved."])])
    )
    assert [(f.paragraph, f.family, f.similarity) for f in doc_findings] == [
        (0, "mit", 1),
        (1000, "proprietary", 1),
    ]
    assert all(0.9 < f.probability <= 1 for f in doc_findings)


def test_edge_case_documents_have_no_findings(findings):
    assert findings(make_edge_case_documents()) == [[]] * len(
        make_edge_case_documents()
    )


def test_model_weights_are_sparse(model):
    ngrams = {
        ngram for family in model.templates for template in family for ngram in template
    }
    nonzero_weights = [
        weight for row in model.weights.values() for weight in row if weight
    ]
    assert len(nonzero_weights) < 0.3 * len(ngrams) * len(model.families)


def test_training_requires_unknown_class(spark):
    with pytest.raises(ValueError, match="unknown"):
        train_licence_model(load_builtin_notices(spark).filter("family != 'unknown'"))


def test_detects_sample_notices_without_udf_or_shuffle(
    spark, sample, model, monkeypatch, capsys
):
    monkeypatch.setattr(jobs, "train_licence_model", lambda _: model)
    family_by_keyword = {
        "Apache": "apache",
        "BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT License": "mit",
    }
    family_by_keyword["All rights reserved"] = "proprietary"
    expected = {
        doc["doc_id"]: [
            family
            for keyword, family in family_by_keyword.items()
            if keyword in doc["text"]
        ]
        for doc in read_rows(sample("sf0.01"))
    }
    scan_df = jobs.licence_scan(spark, sample("sf0.01"))
    for doc_id, licence, confirmed in collect_rows(
        scan_df, "doc_id", "licence", "confirmed"
    ):
        assert confirmed == ",".join(expected[doc_id])
        assert licence in (expected[doc_id] or ["unknown"])
    scan_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
