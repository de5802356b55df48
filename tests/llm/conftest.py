import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """Builds (doc_id, text) rows over several partitions."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
