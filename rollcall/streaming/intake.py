"""Stateless streams that ingest JSON messages into bronze and route bronze rows to valid and quarantine sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    expr,
    from_json,
    json_array_length,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructType

from rollcall.functions.cleaning import is_valid
from rollcall.ingest.bronze import LOAD_DATE, with_load_date
from rollcall.operators.frames import union_all
from rollcall.plans.quarantine import find_invalid_rows
from rollcall.schemas import ACCOUNTS
from rollcall.settings import DEFAULTS, Settings
from rollcall.storage.location import Location
from rollcall.streaming.runner import FolderSink, read_file_stream

_ENVELOPE_SCHEMA = (
    StructType()
    .add("account", ACCOUNTS)
    .add("complete", BooleanType())
    .add("unparsed", StringType())
)


def read_message_stream(folder: Location, settings: Settings = DEFAULTS) -> DataFrame:
    """Read the text files that arrive in a folder as a stream, with one message per line."""
    lines_df = read_file_stream(folder, "value string", "text", settings=settings)
    return lines_df.withColumn("_source_file", col("_metadata.file_path"))


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each JSON message in ``value`` into account columns, preserving the other columns.

    A message that is not a single object matching the schema gets null account columns and is flagged
    ``is_malformed``, with its raw text kept in ``_malformed_message``.
    """
    text = col("value").cast("string")
    # Without an envelope, the parser would stop after the first object and silently drop any trailing content.
    enveloped = concat(lit('{"account":'), text, lit(',"complete":true}'))
    parsed = from_json(
        enveloped, _ENVELOPE_SCHEMA, {"columnNameOfCorruptRecord": "unparsed"}
    )
    # Detect messages that close the envelope and inject their own fields: they do not parse as one array element.
    is_single = json_array_length(concat(lit("["), text, lit("]"))).eqNullSafe(1)
    parse_failed = expr(
        "parsed.unparsed IS NOT NULL OR parsed.account IS NULL OR parsed.complete IS NULL"
    )
    is_malformed = parse_failed | ~col("is_single")
    return messages_df.withColumns({"parsed": parsed, "is_single": is_single}).select(
        *(
            when(~is_malformed, col("parsed.account")[name]).alias(name)
            for name in ACCOUNTS.names
        ),
        is_malformed.alias("is_malformed"),
        when(is_malformed, text).alias("_malformed_message"),
        *(name for name in messages_df.columns if name != "value"),
    )


class MessageIntake:
    """Appends every message in a stream to a bronze folder exactly once, including malformed messages.

    ``messages_df`` must have the payload in ``value`` and its source in ``_source_file``.
    """

    def __init__(self, messages_df: DataFrame, folder: Location):
        now = current_timestamp()
        decoded_df = decode_messages(messages_df).withColumns(
            {"ingest_date": to_date(now), "_ingested_at": now}
        )
        self._bronze = FolderSink(
            with_load_date(decoded_df), folder, partition_by=[LOAD_DATE]
        )

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        return [self._bronze.start(every)]

    def read(self) -> DataFrame:
        return self._bronze.read()


class ValidationRouter:
    """Routes valid bronze rows to one folder and invalid rows, with their quarantine reason, to another.

    Each sink has its own checkpoint and commit log, so a failure in one does not cause duplicates in the other.
    """

    def __init__(self, bronze: DataFrame, folder: Location):
        self.valid = FolderSink(bronze.filter(is_valid()), folder / "valid")
        self.quarantine = FolderSink(find_invalid_rows(bronze), folder / "quarantine")

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        return [self.valid.start(every), self.quarantine.start(every)]

    def read(self) -> DataFrame:
        """Count the records written so far by ``ingest_date`` and ``route`` (``valid`` or the quarantine reason)."""
        valid_df = self.valid.read().select("ingest_date", lit("valid").alias("route"))
        rejected_df = self.quarantine.read().select(
            "ingest_date", col("quarantine_reason").alias("route")
        )
        return (
            union_all([valid_df, rejected_df])
            .groupBy("ingest_date", "route")
            .agg(count("*").alias("records"))
        )
