import random

import pytest

from tests.llm.corpus import documents


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [], "lang")
