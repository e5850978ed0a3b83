"""Small tables that the tests of this folder build themselves."""

import pytest

from playmart.llm.common import prepare


@pytest.fixture
def docs(spark):
    """Make a documents table of texts numbered from 0, with a column whose name clashes with results."""
    prepare(spark)

    def make(texts, first=0):
        rows = [(first + i, t, "x", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string, spans string").repartition(3)

    return make
