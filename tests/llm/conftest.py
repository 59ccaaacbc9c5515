import os
from pathlib import Path

import pytest

from quotemill.llm.corpus import Corpus
from quotemill.runtime import settings
from tests.compare import collect_rows


@pytest.fixture(scope="package", autouse=True)
def narrow_shuffles(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def corpus(spark) -> Corpus:
    return Corpus(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def sample_texts(corpus) -> dict[int, str]:
    return dict(sorted(collect_rows(corpus.documents().select("doc_id", "text"))))
