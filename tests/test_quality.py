"""Feed quality reports against their SQL statements."""

from __future__ import annotations

import pytest

from fleetcast.plans import quality, reference_sql

ENGINE = ["subset", "split", "unit"]

CASES = [
    ("distinct_units", quality.distinct_units, ["subset", "split"]),
    ("approx_engine_count", quality.approx_engine_count, ["subset", "split"]),
    ("missing_reading_profile", quality.missing_reading_profile, ["subset", "split", "channel"]),
    ("constant_channels", quality.constant_channels, ["subset", "channel"]),
    ("engine_life_summary", quality.engine_life_summary, ENGINE),
    ("late_arrival_report", quality.late_arrival_report, ENGINE),
    ("feed_duplicate_report", quality.feed_duplicate_report, ["subset", "split"]),
]


def test_late_arrivals_across_blocks(spark):
    from datetime import datetime, timedelta

    from fleetcast.operators.quality import late_arrival_report

    t0 = datetime(2025, 1, 1)
    # cycle 2 arrives last; cycles 4 and 9 sit in later blocks when blocks hold 3 cycles
    arrivals = {1: 0, 2: 50, 3: 10, 4: 20, 5: 30, 9: 5}
    rows = [("FD001", "train", 1, c, t0 + timedelta(seconds=s)) for c, s in arrivals.items()]
    feed = spark.createDataFrame(rows, "subset string, split string, unit long, cycle long, ingested_at timestamp")
    for block in (3, 1000):
        got = late_arrival_report(feed, block_cycles=block).first()
        # late: 2 (later min 5 -> 45 s), 3 (5 s), 4 (15 s), 5 (25 s); cycle 1 arrived first
        assert (got["cycles"], got["late_cycles"], got["max_delay_seconds"]) == (6, 4, 45.0)
