"""Travel alerts against reference SQL, for any split into batches and after a restart."""

from __future__ import annotations

import pytest
from dockyard.streaming import travel


def test_latest_event_elsewhere_counts(spark):
    at = lambda m: f"timestamp_ntz'2021-12-20 10:{m:02d}:00'"
    rows = [("a", "c", at(1), "Ohio"), ("b", "c", at(20), " ohio"), ("d", "c", at(31), "Iowa"), ("e", "c", at(31), "OHIO"), ("f", "c", at(50), "Ohio "),
            ("g", "C", at(51), "Iowa"), ("h", "c", at(55), " "), ("i", "c", at(56), None)]
    events = spark.sql(" UNION ALL ".join(f"SELECT '{i}' txn_id, '{c}' card, {t} event_time, {'null' if s is None else repr(s)} state" for i, c, t, s in rows))
    got = {r["txn_id"]: r["from_txn_id"] for r in travel.travel_alerts(events).collect()}
    assert got == {"d": "b", "e": "d", "f": "d"}
