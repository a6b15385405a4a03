"""The four lookup tables maintained manually by the business: countries, platforms, age bands and campaigns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, struct, to_json, xxhash64

from rollcall.operators.frames import union_with_label
from rollcall.schemas import LOOKUPS
from rollcall.session import run_concurrently
from rollcall.storage.location import Location
from rollcall.storage.table import Table

# CSV options for spreadsheet exports. Only an empty field is null: NA and None are valid values in these files.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InvalidLookup(ValueError):
    """Raised when a lookup fails validation, for example because of a null or duplicate key."""


@dataclass(frozen=True)
class Lookups:
    """The lookup DataFrames. The first column of each is its unique key."""

    country_codes: DataFrame
    platforms: DataFrame
    age_bands: DataFrame
    campaigns: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LOOKUPS}

    def checksum(self) -> int:
        """Return a checksum of the contents of all lookups, independent of row order."""
        json_dfs = {
            name: df.select(to_json(struct("*")).alias("row"))
            for name, df in self.by_name().items()
        }
        return (
            union_with_label(json_dfs, "lookup")
            .agg(bit_xor(xxhash64("lookup", "row")))
            .first()[0]
            or 0
        )


def read_lookup_files(folder: Location) -> Lookups:
    """Read ``<lookup>.csv`` for each lookup. A header or type mismatch is an error."""
    options = {**CSV_DIALECT, "mode": "FAILFAST", "enforceSchema": False}
    return Lookups(
        **{
            name: folder.spark.read.schema(schema)
            .options(**options)
            .csv((folder / f"{name}.csv").path)
            for name, schema in LOOKUPS.items()
        }
    )


def validate_lookup_keys(lookups: Lookups) -> None:
    """Raise ``InvalidLookup`` if a lookup's first column contains a null or duplicate value."""
    key_dfs = {
        name: df.select(df[0].alias("key")) for name, df in lookups.by_name().items()
    }
    violations = (
        union_with_label(key_dfs, "lookup")
        .groupBy("lookup", "key")
        .count()
        .filter(col("key").isNull() | (col("count") > 1))
        .groupBy("lookup")
        .agg(F.count("*"), F.min("key"))
        .collect()
    )
    if violations:
        details = (
            f"{name} has {count}, such as {example!r}"
            for name, count, example in sorted(violations)
        )
        raise InvalidLookup("missing or repeated keys: " + "; ".join(details))


def store_lookups(lookups: Lookups, folder: Location) -> Lookups:
    """Validate the keys, then overwrite the stored lookups and return them. Writes nothing if validation fails."""
    validate_lookup_keys(lookups)
    return write_lookups(lookups, folder)


def write_lookups(lookups: Lookups, folder: Location) -> Lookups:
    """Overwrite the stored lookups without validation, for builds that validate them separately."""
    writes = [(Table(folder / name), df) for name, df in lookups.by_name().items()]
    written_folders = run_concurrently(
        folder.spark, *(partial(table.write, df) for table, df in writes)
    )
    for (table, df), folders in zip(writes, written_folders):
        table.commit(folders, df.schema)
    return read_stored_lookups(folder)


def read_stored_lookups(folder: Location) -> Lookups:
    """Read the lookups most recently written by ``store_lookups``."""
    return Lookups(**{name: Table(folder / name).read() for name in LOOKUPS})
