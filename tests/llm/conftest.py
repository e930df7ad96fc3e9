import pytest
from tokenizers import Tokenizer

from quaywork.llm.queries import get_tokenizer_path
from tests.llm.corpora import (
    make_documents_table,
    make_edge_case_documents,
    write_table,
)


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_corpus")
    return write_table(
        folder, "documents", make_documents_table(make_edge_case_documents())
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_table(
        tmp_path_factory.mktemp("empty_corpus"), "documents", make_documents_table([])
    )


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Run a test against sample, edge-case (with conflicting column names) and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())
