"""Track bad loads that have been withdrawn. Their rows remain in bronze but are excluded from builds."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollcall.clock import utc
from rollcall.storage.journal import Journal
from rollcall.storage.location import Location


def is_in_loads(column: str, load_times: Iterable[str]) -> Column:
    """Check whether the timestamp in ``column`` is one of ``load_times``. Nulls evaluate to false."""
    return (
        col(column).isin([utc(load_time) for load_time in load_times]).eqNullSafe(True)
    )


class WithdrawalLog:
    """Persistent log of withdrawn load timestamps. Loads are ``pending`` until they are removed from silver."""

    def __init__(self, folder: Location):
        self._journal = Journal(folder)

    def loads(self) -> list[str]:
        return (self._journal.latest() or {}).get("loads", [])

    def pending(self) -> list[str]:
        return (self._journal.latest() or {}).get("pending", [])

    def add(self, load_times: Iterable[datetime]) -> None:
        if new_loads := sorted(
            {utc(load_time).isoformat() for load_time in load_times} - set(self.loads())
        ):
            self._journal.append(
                {
                    "loads": self.loads() + new_loads,
                    "pending": self.pending() + new_loads,
                }
            )

    def settle(self) -> None:
        """Mark all pending withdrawals as applied to silver."""
        if self.pending():
            self._journal.append({"loads": self.loads(), "pending": []})

    def remaining(self, bronze: DataFrame) -> DataFrame:
        """Filter out rows that belong to withdrawn loads."""
        withdrawn_loads = self.loads()
        return (
            bronze.filter(~is_in_loads("_ingested_at", withdrawn_loads))
            if withdrawn_loads
            else bronze
        )
