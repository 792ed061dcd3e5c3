import pytest

from meterproof.llm.byte_bpe import load_vocabulary, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
