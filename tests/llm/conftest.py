import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length int, row_key string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) pairs, with extra columns whose names the operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "host", len(t or ""), 7, "x") for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def stored(spark):
    def read(name, scale="sf0.001"):
        return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))

    return read
