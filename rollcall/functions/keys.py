"""Star schema keys, derived deterministically from natural keys so that no key mapping table is needed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, dayofmonth, lit, md5, month, sha2, year


def require_salt(salt: str | None) -> str:
    """Return the salt, raising if it is missing or empty: unsalted hashes could be matched against known IDs."""
    if not salt:
        raise ValueError(
            "a non-empty secret salt is required to pseudonymize player ids"
        )
    return salt


def pseudonymize(player_id: Column | str, salt: str) -> Column:
    """Return the SHA-256 hex digest of a player ID with the salt appended."""
    return sha2(concat(player_id, lit(require_salt(salt))), 256)


def surrogate_key(natural_key: Column | str) -> Column:
    """Return the MD5 hex digest of a dimension's natural key, without normalizing it."""
    return md5(natural_key)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
