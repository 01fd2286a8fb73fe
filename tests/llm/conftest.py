"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm.building import DOCUMENTS_SCHEMA, make_edge_case_documents, write_corpus


@pytest.fixture
def corpus(spark) -> Callable[[list[dict]], DataFrame]:
    """Return a factory that builds a DataFrame from document records."""
    return lambda records: spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [(0, 1), (3, 0), (3, 0), (10, None), (11, 7), (20, 0), (None, 1)]
    pages = [
        (1, None, None),
        (2, "", ""),
        *[(3, "u", "<p>Same 🙂")] * 2,
        (None, "u", "<nav>Menu"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        make_edge_case_documents(),
        [dict(zip(("doc_id", "toxic"), label)) for label in labels],
        [dict(zip(("page_id", "url", "html"), page), text="extra") for page in pages],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["odd", "sample"])
def any_corpus(request, odd_corpus, sample) -> str:
    """Run a test against both the edge-case corpus and the sample corpus."""
    return odd_corpus if request.param == "odd" else sample("sf0.01")
