"""Fault injection for simulating a process crash during a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from rollcall.storage.location import Location


@contextmanager
def stopping_at(path_part: str, after_saving: bool = False):
    """Inject a failure when state is saved to a path containing ``path_part``, and assert that the block raises it.

    The failure occurs just before the write, or just after it if ``after_saving`` is true.
    """
    original_create_text = Location.create_text

    def create_text_or_fail(location, text):
        if path_part not in location.path or after_saving:
            original_create_text(location, text)
        if path_part in location.path:
            raise OSError("stopped by the test")

    with patch.object(Location, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
