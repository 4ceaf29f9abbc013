import pytest

from forecourt.llm.vocabulary import SentencePieceVocabulary
from tests.helpers import table_rows


@pytest.fixture(scope="session")
def sample_documents(sample):
    return table_rows(sample.dir, "documents")


@pytest.fixture(scope="session")
def pieces():
    return SentencePieceVocabulary.read()
