import pytest

from tests.llm.support import edge_case_documents, edge_case_embeddings, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (5, 1, 0),
        (5, 1, 0),
        (8, 1, 0),
        (9, 1, 0),
        (9, 1, 1),
        (11, 1, 0),
        (13, 0, 0),
        (14, 0, 0),
    ]
    incomplete = [(0, 1, 0), (3, None, 0), (4, 1, None), (None, 1, 0), (99, 0, 1)]
    tables = {
        "documents": edge_case_documents(),
        "embeddings": edge_case_embeddings(),
        "labels": labels + incomplete,
    }
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    """Run a test on the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
