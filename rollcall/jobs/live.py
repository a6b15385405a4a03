"""Factories for a warehouse's streaming jobs, which write under its ``live`` folder and never modify gold."""

from __future__ import annotations

from pyspark.sql.types import DateType, StructField, StructType

from rollcall import schemas
from rollcall.ingest.bronze import LOAD_DATE, read_landing_stream
from rollcall.ingest.extract import IncrementalExtractor
from rollcall.jobs.warehouse import Warehouse
from rollcall.sources.lookups import read_stored_lookups
from rollcall.storage.location import Location
from rollcall.streaming.intake import (
    MessageIntake,
    ValidationRouter,
    read_message_stream,
)
from rollcall.streaming.players import LiveAggregate, LiveReconciliation, live_silver
from rollcall.streaming.runner import StreamingJob, read_file_stream
from rollcall.streaming.signups import HourlyCounts, SignupBursts

STREAMS = ("routed", "silver", "aggregate", "reconciliation", "hourly", "bursts")
_STORED_MESSAGE_SCHEMA = StructType(
    [*schemas.BRONZE_REGISTRATIONS, StructField(LOAD_DATE, DateType())]
)


def create_message_intake(warehouse: Warehouse, input_dir: Location) -> MessageIntake:
    """Create the job that ingests messages from ``input_dir`` into the warehouse's live bronze table."""
    return MessageIntake(
        read_message_stream(input_dir, warehouse.settings), warehouse.live / "messages"
    )


def create_streaming_job(
    warehouse: Warehouse, name: str, from_messages: bool = False
) -> StreamingJob:
    """Create the named job from ``STREAMS``, reading from either the landing zone or the ingested messages."""
    output_dir = warehouse.live / name
    lookups = read_stored_lookups(warehouse.lookup_folder)
    settings = warehouse.settings
    if from_messages:
        bronze = read_file_stream(
            warehouse.live / "messages", _STORED_MESSAGE_SCHEMA, settings=settings
        )
    else:
        bronze = read_landing_stream(
            warehouse.landing / IncrementalExtractor.REGISTRATIONS,
            schemas.ACCOUNTS,
            settings,
        )
    match name:
        case "routed":
            return ValidationRouter(bronze, output_dir)
        case "silver":
            return live_silver(bronze, output_dir, lookups.country_codes, settings)
        case "aggregate":
            return LiveAggregate(bronze, output_dir, lookups, warehouse.salt, settings)
        case "reconciliation":
            control_totals = read_landing_stream(
                warehouse.landing / IncrementalExtractor.SOURCE_COUNTS,
                schemas.CONTROL_TOTALS,
                settings,
            )
            return LiveReconciliation(bronze, control_totals, output_dir, settings)
        case "hourly":
            return HourlyCounts(bronze, output_dir, settings)
        case "bursts":
            return SignupBursts(bronze, output_dir, lookups.country_codes, settings)
    raise ValueError(f"{name!r} is not one of {STREAMS}")
