"""Configurable thresholds and business rules, with their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from decimal import Decimal

# Maps each canonical platform code to the lowercase aliases that clients report.
PLATFORM_ALIASES = {
    "pc": ("pc", "windows", "steam", "epic"),
    "ps5": ("ps5", "playstation", "playstation 5"),
    "xbox": ("xbox", "xsx", "xss", "xbox series x"),
    "switch": ("switch", "nintendo switch"),
    "ios": ("ios", "iphone", "ipad"),
    "android": ("android",),
}


@dataclass(frozen=True)
class Settings:
    """Pipeline configuration. Secrets (the salt and source credentials) are passed separately."""

    first_watermark: datetime = datetime(2024, 1, 1, tzinfo=UTC)
    overlap_hours: int = 1
    lookback_days: int = 3
    platform_aliases: Mapping[str, tuple[str, ...]] = field(
        default_factory=PLATFORM_ALIASES.copy
    )
    country_sources: tuple[str, ...] = ("billing", "ip_geo", "unknown")
    min_birth_year: int = 1900
    quarantine_days: int = 30
    quarantine_warning_days: int = 1
    calendar_start: date = date(2024, 1, 1)
    calendar_horizon_days: int = 365
    min_cell_size: int = 10
    reconcile_days: int = 7
    reconcile_tolerance: Decimal = Decimal("0.005")
    stale_warn_hours: int = 26
    stale_error_hours: int = 48
    incremental_gold: bool = False
    # Maximum total size of new files per load or streaming batch, which bounds reprocessing after an interruption.
    max_batch_bytes: int = 256 * 1024**3
    # Retention period for a live table's replaced files, which limits how long a read can safely run.
    live_retention_minutes: int = 6 * 60

    @property
    def platform_by_spelling(self) -> dict[str, str]:
        """Mapping from each accepted alias to its platform code."""
        return {
            alias: code
            for code, aliases in self.platform_aliases.items()
            for alias in aliases
        }

    def with_platform_aliases(
        self, extra_aliases: Mapping[str, Iterable[str]]
    ) -> Settings:
        """Return a copy with extra aliases, keyed by platform code. An alias cannot map to two platforms."""
        aliases = dict(self.platform_aliases)
        code_by_alias = self.platform_by_spelling
        for code, raw_aliases in extra_aliases.items():
            for alias in (raw_alias.strip(" ").lower() for raw_alias in raw_aliases):
                if alias not in code_by_alias:
                    code_by_alias[alias] = code
                    aliases[code] = (*aliases.get(code, ()), alias)
                elif code_by_alias[alias] != code:
                    raise ValueError(
                        f"{alias!r} already stands for {code_by_alias[alias]!r}"
                    )
        return replace(self, platform_aliases=aliases)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse TOML overrides of the defaults. A ``[platform_aliases]`` section extends the built-in aliases."""
        overrides = tomllib.loads(text, parse_float=Decimal)
        aliases = overrides.pop("platform_aliases", {})
        return cls(**overrides).with_platform_aliases(aliases)


DEFAULTS = Settings()
