import os

import pytest

from rollcall.llm.queries import piece_model_path
from tests.support.compare import SnapshotCheck


@pytest.fixture(scope="session")
def corpus(spark, data_root) -> SnapshotCheck:
    """Load the generated documents, pages and benchmark tables. Set ``TEST_CORPUS`` to use another snapshot."""
    snapshot_dir = data_root / os.environ.get("TEST_CORPUS", "sf0.01")
    return SnapshotCheck(
        spark, snapshot_dir, tables=("documents", "pages", "benchmark")
    )


@pytest.fixture(scope="session")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the SentencePiece model")
    return piece_model_path()


@pytest.fixture
def as_if_large(spark, no_broadcasts, monkeypatch):
    """Force the large-corpus code paths: many batches, multi-stage shuffles, split groups and no broadcast joins."""
    monkeypatch.setattr("rollcall.llm.frames._MIN_BLOCK_ROWS", 5)
    monkeypatch.setattr("rollcall.llm.parcels.MAX_FAN_OUT", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(params=["small", "as if large"])
def either_plan(request):
    if request.param == "as if large":
        request.getfixturevalue("as_if_large")
