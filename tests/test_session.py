"""Test how the Spark session configuration affects compression and file splitting for large tables."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rollcall.functions.keys import pseudonymize
from rollcall.session import configure_session
from rollcall.storage.location import Location
from rollcall.storage.table import Table
from tests.support.compare import values
from tests.support.rows import SALT

NUM_PLAYERS = 1_200_000


@pytest.fixture(scope="module")
def pseudonyms(spark, tmp_path_factory) -> Table:
    """Return a table written by a single task, in a session that does not split files just to match the core count."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    table = Table(Location(session, str(tmp_path_factory.mktemp("pseudonyms"))))
    table.replace(
        session.range(0, NUM_PLAYERS, 1, 1).select(
            pseudonymize(col("id").cast("string"), SALT).alias("key")
        )
    )
    return table


def test_stored_pseudonyms_compress_close_to_32_byte_digest_size(pseudonyms):
    assert pseudonyms.location.size() < 40 * NUM_PLAYERS


def test_large_file_is_split_across_input_partitions(pseudonyms):
    rows_per_partition = values(
        pseudonyms.read().groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(rows_per_partition) == NUM_PLAYERS
        and max(rows_per_partition) < 0.9 * NUM_PLAYERS
    )
