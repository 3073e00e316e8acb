from __future__ import annotations

from datetime import date, timedelta

from quayflow.plans.quality.volumes import (
    TRAILING_DAYS,
    detect_volume_anomalies,
    feed_volume_alerts,
)
from tests.support import (
    create_df,
    collect_sorted_rows,
    make_shipment,
    update,
    write_inputs,
)


def test_detects_surges_drops_and_silent_days_against_baseline(spark):
    daily_counts = [10] * TRAILING_DAYS + [38, 4, 0, 0, 10]
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(len(daily_counts))]
    rows = [
        ("steady", day) for day, count in zip(days, daily_counts) for _ in range(count)
    ]
    volumes_df = detect_volume_anomalies(
        create_df(spark, "feed string, day date", [*rows, ("new", days[-1])]), 2.0
    )

    with_baseline_df = volumes_df.where("usual_rows IS NOT NULL")
    assert collect_sorted_rows(
        with_baseline_df, "day", "usual_rows", "silent_days", "alert"
    ) == [
        (date(2025, 1, 29), 10.0, 0, "surge"),
        (date(2025, 1, 30), 11.0, 0, "drop"),
        (date(2025, 1, 31), 302 / 28, 1, "silent"),
        (date(2025, 2, 1), 292 / 28, 2, "silent"),
        (date(2025, 2, 2), 282 / 28, 0, None),
    ]
    assert collect_sorted_rows(volumes_df.where("feed = 'new'")) == [
        ("new", days[-1], 1, 0, None, None)
    ]


def test_stalled_feed_is_flagged_silent_while_another_is_active(spark, tmp_path):
    later_updates = [update(1, updated_at="2025-01-23")]
    source = write_inputs(
        tmp_path, raw_shipments=[make_shipment()], shipment_updates=later_updates
    )
    assert collect_sorted_rows(
        feed_volume_alerts(spark, source), "feed", "day", "silent_days", "alert"
    ) == [
        ("raw_shipments", date(2025, 1, 21), 0, None),
        ("raw_shipments", date(2025, 1, 22), 1, "silent"),
        ("raw_shipments", date(2025, 1, 23), 2, "silent"),
        ("shipment_updates", date(2025, 1, 23), 0, None),
    ]
