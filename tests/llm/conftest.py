"""Fixtures for the training data operator tests."""

import pytest
from tokenizers import Tokenizer

from shoptrail.llm.encoding import vocabulary_path
from shoptrail.llm.recipes import TRAINING_VOCABULARY
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df


@pytest.fixture(scope="session")
def unmerged(spark):
    """Return a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def odd_documents(unmerged):
    return make_documents_df(unmerged, EDGE_CASE_DOCUMENTS)


@pytest.fixture
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return vocabulary_path(TRAINING_VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that passes the whole text directly to ``tokenizers``."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
