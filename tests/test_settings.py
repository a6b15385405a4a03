from datetime import date
from decimal import Decimal

import pytest

from rollcall.clock import start_of_utc_day, utc
from rollcall.settings import DEFAULTS, Settings


def test_toml_settings_override_defaults_and_add_aliases():
    settings = Settings.from_toml("""
        reconcile_tolerance = 0.01
        calendar_start = 2020-05-01
        [platform_aliases]
        pc = [" Deck "]
        cloud = ["cloud"]
        """)
    assert (settings.reconcile_tolerance, settings.calendar_start) == (
        Decimal("0.01"),
        date(2020, 5, 1),
    )
    assert settings.platform_by_spelling == DEFAULTS.platform_by_spelling | {
        "deck": "pc",
        "cloud": "cloud",
    }


def test_unknown_setting_is_rejected():
    with pytest.raises(TypeError, match="min_cel_size"):
        Settings.from_toml("min_cel_size = 3")


def test_alias_cannot_map_to_multiple_platforms():
    with pytest.raises(ValueError, match="already stands for 'pc'"):
        DEFAULTS.with_platform_aliases({"xbox": ["Windows"]})


def test_day_boundaries_use_utc():
    assert start_of_utc_day(utc("2024-03-01T01:00+02:00"), days_back=1) == utc(
        "2024-02-28"
    )
