"""Declared schemas for all warehouse inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The date column used to partition silver and gold and to group nearly every report.
DAY = "registration_date"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCOUNTS = _schema(
    player_id=StringType(),
    created_at=TimestampType(),
    platform=StringType(),
    country_code=StringType(),
    country_source=StringType(),
    birth_year=IntegerType(),
    campaign_id=StringType(),
    app_version=StringType(),
    is_internal=BooleanType(),
    consent_analytics=BooleanType(),
)
CONTROL_TOTALS = _schema(registration_date=DateType(), registration_count=LongType())
LINEAGE = _schema(
    ingest_date=DateType(), _ingested_at=TimestampType(), _source_file=StringType()
)

BRONZE_REGISTRATIONS = StructType([*ACCOUNTS, *LINEAGE])
BRONZE_SOURCE_COUNTS = StructType(
    [*CONTROL_TOTALS, StructField("shard_id", LongType()), *LINEAGE]
)

# The first column of each lookup is its key.
LOOKUPS = {
    "country_codes": _schema(
        country_code=StringType(),
        alpha3=StringType(),
        country_name=StringType(),
        region=StringType(),
    ),
    "platforms": _schema(
        platform_code=StringType(),
        platform_name=StringType(),
        platform_family=StringType(),
    ),
    "age_bands": _schema(
        age_band_label=StringType(),
        min_age=IntegerType(),
        max_age=IntegerType(),
        is_minor=BooleanType(),
        sort_order=IntegerType(),
    ),
    "campaigns": _schema(
        campaign_id=StringType(), channel=StringType(), partner=StringType()
    ),
}


def rescued_column_name(column: str) -> str:
    """Return the name of the bronze column that stores a column's type-mismatched raw values as strings."""
    return f"rescued_{column}"


def evolve_schema(
    current_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Merge new columns from ``incoming_schema`` into ``current_schema``, raising ``TypeError`` on a type change."""
    fields_by_name = {field.name.lower(): field for field in current_schema}
    for field in incoming_schema:
        merged_field = fields_by_name.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        if merged_field.dataType != field.dataType:
            raise TypeError(
                f"column {field.name} changed from {merged_field.dataType.simpleString()} "
                f"to {field.dataType.simpleString()}"
            )
    return StructType(list(fields_by_name.values()))
