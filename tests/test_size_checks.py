"""Lookup tables past their size limits are joined by shuffle and give the same rows."""

from __future__ import annotations

import pytest

from compare import rows_of_spark
from legajo.operators import catalog, decode, dimensions
from legajo.plans import common, filings, manifests


@pytest.mark.parametrize("job", [manifests.folder_settlements, manifests.attendance_manifest, filings.pending_hires])
def test_rows_do_not_depend_on_how_lookups_are_joined(spark, odd_dir, monkeypatch, job):
    expected = rows_of_spark(job(spark, odd_dir))
    for module, limit in ((common, "CLIENT_BROADCAST_ROWS"), (catalog, "CONSTANT_MATCH_ROWS"),
                          (decode, "DICTIONARY_BROADCAST_ROWS")):
        monkeypatch.setattr(module, limit, 0)
    for function in (dimensions.broadcast_if_small, decode.fetch_small):
        monkeypatch.setattr(function, "__defaults__", (0,))
    assert expected and rows_of_spark(job(spark, odd_dir)) == expected
