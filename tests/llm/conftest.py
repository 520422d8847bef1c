"""Shared model fixtures."""

import pytest

from tideload.llm import queries
from tideload.llm.personal_data import fit_tagger
from tideload.queries.service import table


@pytest.fixture(scope="session")
def tokenizer(spark):
    return queries.load_tokenizer(spark)


@pytest.fixture(scope="session")
def tagger(spark, medium_dir):
    return fit_tagger(table(spark, medium_dir, "documents"))
