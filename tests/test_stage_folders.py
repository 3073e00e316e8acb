from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayflow.layouts import LANE, LAYOUTS
from quayflow.plans.warehouse.stage_folders import load_parquet_stages
from quayflow.sources.namespace import Namespace
from tests.support import parse_ts, collect_sorted_rows

DST_GAP_TIMESTAMP = parse_ts("2024-03-10T02:30")
FILES = {
    "lane/typed": {"origin_port": ["A"], "shipments": [2], "total_spend_usd": [1.5]},
    "lane/text [1]+%": {"origin_port": [7], "shipments": ["2.5"], "SHIPMENTS": [9]},
    "lane/refused": {"shipments": ["1", "1,204"]},
    "lane/foreign": {"other": [1]},
    "customer/dates": {"month": [date(2024, 3, 1)], "shipments": [12.0]},
    "customer/refused": {"month": ["2024-02-30"]},
    "event/times": {"latest_event_ts": [DST_GAP_TIMESTAMP]},
    "event/text": {"latest_event_ts": ["2024-03-10T02:30:00", "soon"]},
    "event/epoch": {"latest_event_ts": [1710037800000000]},
}


def test_loads_mixed_schema_files_and_preserves_data_on_failure(
    spark, tmp_path, namespace
):
    stages_dir = tmp_path / "stages"
    for layout in LAYOUTS:
        (stages_dir / layout.stage).mkdir(parents=True)
    for name, columns in FILES.items():
        pq.write_table(pa.table(columns), stages_dir / name)

    assert collect_sorted_rows(
        load_parquet_stages(spark, str(stages_dir), namespace)
    ) == [
        (
            "customer",
            "dates",
            1,
            1,
            8,
            12,
            None,
            parse_ts("2024-03-01"),
            parse_ts("2024-03-01"),
        ),
        ("customer", "refused", 1, 0, 0, None, None, None, None),
        ("event", "epoch", 1, 1, 4, None, None, DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP),
        ("event", "text", 2, 2, 9, None, None, DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP),
        ("event", "times", 1, 1, 4, None, None, DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP),
        ("lane", "foreign", 1, 1, 9, None, None, None, None),
        ("lane", "refused", 2, 0, 0, None, None, None, None),
        ("lane", "text [1]+%", 1, 1, 7, 3, None, None, None),
        ("lane", "typed", 1, 1, 6, 2, 1.5, None, None),
    ]
    assert sorted(
        str(path.relative_to(stages_dir)) for path in stages_dir.glob("*/*")
    ) == sorted(FILES)
    warehouse = Namespace(spark, namespace).warehouse
    rejected_df = warehouse.table("refused_lane_files").read()
    assert collect_sorted_rows(rejected_df) == [
        ("refused", 1, "shipments is no decimal(38,0): 1,204")
    ]

    (stages_dir / "lane" / "broken").write_text("Made up to be no Parquet file.")
    with pytest.raises(Exception, match="Parquet"):
        load_parquet_stages(spark, str(stages_dir), namespace)
    assert collect_sorted_rows(warehouse.table(LANE.table).read(), "origin_port") == [
        (None,),
        ("7",),
        ("A",),
    ]
