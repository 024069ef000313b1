"""Shared corpus fixtures."""

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Return a data directory of edge-case documents, some of them labelled."""
    labels = [
        {"doc_id": doc_id, "quality": (1, 0, None)[doc_id % 3]}
        for doc_id in [*range(110), 100]
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=made_up.make_edge_case_documents(),
        labels=[*labels, {"doc_id": None, "quality": 1}],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """Return a data directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["supplied", "odd_corpus"])
def any_corpus(request):
    """Parametrize a test over the supplied and edge-case corpora."""
    return request.getfixturevalue(request.param)
