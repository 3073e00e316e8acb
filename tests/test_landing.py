from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from quayflow.plans.layers.bronze import landing_csv_export, landing_read_events
from quayflow.schemas import EVENTS, RAW_TABLES
from quayflow.sources.inputs import Inputs
from quayflow.sources.landing import (
    resolve_landing_path,
    parse_lines,
    read_landing,
    write_landing,
)
from quayflow.sources.namespace import Namespace
from tests.support import assert_same_rows, parse_ts, create_df, collect_sorted_rows

PAIR_SCHEMA = "first string, second string"
special_char_text = st.text(st.sampled_from(list('ab ,"\\\n\r\t#\x00é🚢')), max_size=6)
text_or_null = st.none() | special_char_text
text_pairs = st.lists(st.tuples(text_or_null, text_or_null), min_size=150, max_size=200)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(rows=text_pairs)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, rows):
    root = str(tmp_path_factory.mktemp("landing"))
    original_df = create_df(spark, PAIR_SCHEMA, rows)
    write_landing(spark, root, {"pairs": original_df})
    loaded_df = read_landing(
        spark, resolve_landing_path(spark, root, "pairs"), original_df.schema
    )
    assert_same_rows(loaded_df.select(*original_df.columns), original_df)
    assert loaded_df.where("corrupt_line IS NOT NULL").isEmpty()


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(rows=text_pairs)
def test_parse_lines_preserves_quoted_field_values(spark, rows):
    def quote_field(text):
        return (
            ""
            if text is None
            else '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        )

    lines_df = create_df(
        spark, "line_text string", [(",".join(map(quote_field, row)),) for row in rows]
    )
    parsed_df = parse_lines(lines_df, StructType.fromDDL(PAIR_SCHEMA))
    assert_same_rows(
        parsed_df.drop("corrupt_line"), create_df(spark, PAIR_SCHEMA, rows)
    )


def test_export_overwrites_all_four_folders_and_is_readable_as_input(
    spark, tiny, awkward, namespace
):
    landing_csv_export(spark, tiny, namespace)
    landing_csv_export(spark, awkward, namespace)
    root = Namespace(spark, namespace).landing
    for name in RAW_TABLES:
        assert_same_rows(
            Inputs(spark, f"landing:{root}")[name], Inputs(spark, awkward)[name]
        )
    files = list(
        Path(resolve_landing_path(spark, root, "shipment_events_csv")).glob("*.csv")
    )
    assert files
    assert all(file.read_text().startswith(",".join(EVENTS.names)) for file in files)


@pytest.fixture
def delivered(tmp_path):
    """Simulate an externally written landing folder with two intentionally malformed records."""
    folder = tmp_path / "shipment_events_csv"
    folder.mkdir()
    (folder / "day1.csv").write_text(
        "shipment_id,event_ts,event_type,event_location_port,event_notes\n"
        "S1,2025-03-09T02:30:00.000Z,Arrived,A,\n"
        "S2,pending,Arrived,A,note\n"
        "S3,2025-03-09T02:30:00\n"
    )
    return folder


def test_read_landing_retains_malformed_records(spark, delivered):
    event_ts = parse_ts("2025-03-09T02:30")
    assert collect_sorted_rows(read_landing(spark, str(delivered), EVENTS)) == [
        ("day1.csv", "S1", event_ts, "Arrived", "A", None, None),
        ("day1.csv", "S2", None, "Arrived", "A", "note", "S2,pending,Arrived,A,note"),
        ("day1.csv", "S3", event_ts, None, None, None, "S3,2025-03-09T02:30:00"),
    ]


def test_landing_source_raises_on_malformed_record(spark, delivered):
    with pytest.raises(Exception, match="Malformed record: day1.csv: S2,pending"):
        Inputs(spark, f"landing:{delivered.parent}")["raw_events"].select(
            "shipment_id"
        ).collect()


def test_landed_lines_are_split_into_bronze_and_quarantine(spark, awkward, namespace):
    landing_read_events(spark, awkward, namespace)
    store = Namespace(spark, namespace)
    assert collect_sorted_rows(
        store.table("bronze_landed_events").read(), "event_notes"
    ) == [
        ("",),
        ("NULL",),
        ("NULL",),
        ('a "b", c\\',),
        ("two\nlines 封印",),
    ]
    assert collect_sorted_rows(
        store.table("quarantine_landed_events").read(), "file_name", "corrupt_line"
    ) == [
        ("events.csv", "S1,2025,Arrived,A,"),
        ("events.csv", "S1,2025-03-09T02:30:00,Arrived,A,,"),
        ("events.csv", "S1,31/02/2025 10:00,Arrived,A,"),
        ("events.csv", ",".join(EVENTS.names)),
    ]
