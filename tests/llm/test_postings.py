from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm.batches import map_batches, pack, unpack
from rollcall.llm.parcels import PACKET_SCHEMA, ShuffleRouter
from rollcall.llm.postings import address
from rollcall.llm.words import mix
from tests.support.compare import values


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers


@pytest.mark.parametrize(
    "fan_out", [50, 8, 4], ids=["no stop", "one stop", "two stops"]
)
def test_routes_every_record_to_its_bucket_with_bounded_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr("rollcall.llm.parcels.MAX_FAN_OUT", fan_out)
    router = ShuffleRouter(buckets=50)
    all_ids = np.arange(-2000, 3000)

    def send(batch):
        hashes = mix(batch["id"].to_numpy().view(np.uint64))
        return router.send(hashes, [hashes, batch["id"].to_numpy()])

    def receive(hashes, ids):
        return pa.table({"ids": [np.sort(ids[hashes == mix(ids.view(np.uint64))])]})

    packets_df = map_batches(
        spark.range(-2000, 3000, numPartitions=6), send, PACKET_SCHEMA
    )
    assert packets_df.count() <= 6 * fan_out
    buckets = (mix(all_ids.view(np.uint64)) >> 32) % 50
    expected = sorted(all_ids[buckets == bucket].tolist() for bucket in range(50))
    assert (
        values(router.deliver(packets_df, receive, "ids array<long>"), "ids")
        == expected
    )


def test_hot_hash_is_spread_across_buckets_and_each_duplicate_is_colocated_with_an_earlier_document():
    doc_ids_by_bucket = defaultdict(set)
    for batch in np.split(np.arange(20_000), 200):
        for posting_index, routing_hash in zip(
            *address(np.full(len(batch), 7, np.uint64), batch)
        ):
            doc_ids_by_bucket[(routing_hash >> 32) % 50].add(batch[posting_index])
    assert max(map(len, doc_ids_by_bucket.values())) < 2000
    assert set().union(
        *(ids - {min(ids)} for ids in doc_ids_by_bucket.values())
    ) == set(range(1, 20_000))
