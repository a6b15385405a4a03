"""The streams give the batch result however their input is cut up, ordered, repeated and interrupted."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from rollcall.clock import utc
from rollcall.schemas import ACCOUNTS
from rollcall.snapshot import Snapshot
from rollcall.storage.table import Table
from rollcall.streaming import sql
from rollcall.streaming.intake import (
    MessageIntake,
    ValidationRouter,
    read_message_stream,
)
from rollcall.streaming.runner import await_queries, read_file_stream
from rollcall.streaming.signups import HourlyCounts, SignupBursts
from tests.support.compare import collect_sorted_rows, values
from tests.support.rows import account, make_edge_case_timestamp_rows, bronze, delivered


def deliver(rows, inbox, *thirds):
    """Append some thirds of the rows, cut without regard to time."""
    rows.filter(pmod(xxhash64("*"), 3).isin(*thirds)).write.mode("append").parquet(
        inbox.path
    )
    return read_file_stream(inbox, rows.schema)


@pytest.fixture
def feed(folder):
    """Has a job take one more batch, and returns the job."""

    def run(open_job, rows, *arguments):
        rows.write.mode("append").parquet((folder / "inbox").path)
        job = open_job(
            read_file_stream(folder / "inbox", rows.schema),
            folder / open_job.__name__,
            *arguments,
        )
        await_queries(job.start())
        return job

    return run


def test_a_running_stream_takes_files_as_they_come(spark, folder):
    inbox = folder / "inbox"
    rows = bronze(spark, delivered("a"), delivered("b"))
    Path(inbox.path).mkdir()
    job = HourlyCounts(
        read_file_stream(inbox, rows.schema, max_files=1), folder / "job"
    )
    (query,) = job.start(every="100 milliseconds")
    try:
        rows.write.mode("append").parquet(inbox.path)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert (values(job.read(), "registrations"), job.table.version) == ([2] * 4, 2)


def test_routing_a_batch_again_doubles_no_row(awkward_snapshot, folder):
    data = Snapshot(awkward_snapshot.spark, awkward_snapshot.path)
    await_queries(
        ValidationRouter(
            deliver(data.bronze, folder / "inbox", 1), folder / "job"
        ).start()
    )
    # Without its commit marker, Spark takes the batch for unfinished and runs it again.
    for marker in Path(folder.path, "job").glob("*/_checkpoint/commits/*"):
        marker.unlink()
    router = ValidationRouter(
        deliver(data.bronze, folder / "inbox", 0, 2), folder / "job"
    )
    await_queries(router.start())

    awkward_snapshot.assert_matches(lambda *_: router.read(), sql.ROWS_BY_ROUTE)
    assert collect_sorted_rows(router.valid.read()) == collect_sorted_rows(
        data.bronze.dropna(subset=["player_id", "created_at"])
    )


def test_a_late_sign_up_joins_two_bursts_across_midnight(
    spark, feed, lookups, either_join
):
    midnight = utc("2024-01-10 00:00")
    pause = timedelta(minutes=5)

    def sign_up(*steps, shift=timedelta(0)):
        rows = bronze(
            spark,
            *(
                delivered("bot", midnight + n * pause + shift, campaign_id="x")
                for n in steps
            ),
        )
        return feed(SignupBursts, rows, lookups.country_codes).read()

    sign_up(*range(-9, -1), *range(600))
    assert values(sign_up(-1, shift=timedelta(microseconds=1)), "registrations") == [
        601
    ]
    assert collect_sorted_rows(sign_up(-1), "first_at", "last_at", "registrations") == [
        (midnight - 9 * pause, midnight + 599 * pause, 610)
    ]


def test_each_burst_is_one_row_and_only_days_with_a_changed_one_are_rewritten(
    spark, feed, lookups, monkeypatch
):
    monkeypatch.setattr("rollcall.storage.changes.MAX_FOLDERS_PER_DATE", 1)

    def sign_up(*moments):
        rows = bronze(
            spark, *(delivered("bot", moment, campaign_id="x") for moment in moments)
        )
        return feed(SignupBursts, rows, lookups.country_codes)

    sign_up(*(f"2024-01-10 {hour:02}:00" for hour in range(24)))
    table = sign_up("2024-01-10 12:05").table
    assert values(table.read(), "registrations") == [1] * 23 + [2]
    assert (table.last_note("replaced"), table.last_note("inserted")) == (1, 0)

    files = table.read().inputFiles()
    job = sign_up("2024-01-11 12:00")
    assert set(files) < set(job.table.read().inputFiles())
    assert (job.table.dates(), job.table.read().count()) == (
        ["2024-01-10", "2024-01-11"],
        25,
    )
    assert values(job.read(min_signups=1), "registrations") == [1] * 24 + [2]

    files = job.table.read().inputFiles()
    stored = sign_up(
        "2024-01-10 00:30", "2024-01-10 23:30", "2024-01-11 18:00"
    ).table.read()
    assert set(files) < set(stored.inputFiles())
    assert (
        values(
            spark.read.parquet(*(set(stored.inputFiles()) - set(files))),
            "registrations",
        )
        == [1] * 3
    )


def test_broken_clocks_do_not_stop_a_stream(spark, feed, lookups):
    rows = make_edge_case_timestamp_rows(spark)
    for batch in (rows, rows.withColumn("player_id", lit("another"))):
        hourly = feed(HourlyCounts, batch)
        bursts = feed(SignupBursts, batch, lookups.country_codes)
    assert values(hourly.read(), "registrations") == [2] * 16
    assert values(bursts.read(min_signups=1), "registrations") == [2] * 4


def test_every_message_is_stored_once_and_malformed_ones_keep_their_text(folder):
    intact = account(" é😀\n", "2024-01-30 12:00:00.000001", app_version='"\\')
    # Deliberately corrupted messages, made up for the test.
    malformed = [
        "",
        "null",
        "[{}]",
        '"player_id":"a"}',
        '{"player_id":"a"',
        '{"birth_year":"old"}',
        "{}{}",
        "{}} {",
    ]
    malformed += [
        '{"player_id":"a"},"account":{"player_id":"b"}',
        '{"player_id":"a"},"x":{"player_id":"b"}',
        '{"player_id":"a"},"complete":true} junk',
        '{"player_id":"a"}] junk',
    ]
    inbox = Path(folder.path, "inbox")
    inbox.mkdir()
    for number, messages in enumerate(
        [[json.dumps(intact, default=str), "{}"], malformed, []]
    ):
        (inbox / f"{number}.json").write_text(
            "".join(f"{message}\n" for message in messages)
        )
        intake = MessageIntake(read_message_stream(folder / "inbox"), folder / "bronze")
        await_queries(intake.start())

    stored = intake.read().filter("_ingested_at IS NOT NULL")
    nulls = (None,) * len(ACCOUNTS)
    assert collect_sorted_rows(stored.filter("NOT is_malformed"), *ACCOUNTS.names) == [
        nulls,
        tuple(intact.values()),
    ]
    assert collect_sorted_rows(
        stored.filter("is_malformed"), "_malformed_message", *ACCOUNTS.names
    ) == [(text, *nulls) for text in sorted(malformed)]
