import pytest

from tests.llm.support import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})
