"""Merging weekly exports one by one gives what building everything at once would."""

from __future__ import annotations

import tempfile

import pytest
from frame_checks import assert_same, data_dir

from lendlake.plans import weekly

LINES = "export_batch long, received_on date, id string, books string, book_checkout string, book_returned string, days_allowed_to_borrow string, customer_id string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_update_equals_building_at_once(spark, folder):
    assert_same(weekly.weekly_register_update_job(spark, data_dir(folder)), weekly.WEEKLY_REGISTER_UPDATE_SQL, data_dir(folder))
