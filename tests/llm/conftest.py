import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_edge_case_corpus(sample_dir, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def no_corpus_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_corpus(sample_dir, tmp_path_factory.mktemp("no_corpus"))
