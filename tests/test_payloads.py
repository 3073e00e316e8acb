from __future__ import annotations

from pyspark.sql import functions as F

from quayflow.functions.payloads import infer_json_field_types, parse_json_fields
from quayflow.plans.warehouse.branch_loads import stage_load_lane
from tests.awkward import make_stage_records
from tests.support import create_df, collect_sorted_rows, write_inputs

# Intentionally malformed synthetic payloads.
INVALID_JSON_OBJECTS = [
    '{"a":"A"}] junk {"x":1}',
    '{"a":1},{"b":2}',
    '{"a":1},{"b":2}]',
    '{"a":1} 2',
    "{1:2}",
    "{1.5 :2}",
    '{"a":01}',
    '{"a":1.}',
    '{"a":-}',
    '{"a":"open}',
    "12",
    "null",
    "",
]


def test_parse_json_fields_preserves_value_formatting(spark):
    escaped = '\\"1' * 20_000
    prefix = r'{"a":12345678.90, "b":1e2,"c":"7\\","d":[-0.10,{"9":"1"}],'
    payload = prefix + f'"e":"{escaped}","f":-0}}'
    parsed_df = create_df(spark, "payload string", [(payload,)]).select(
        parse_json_fields(F.col("payload"))
    )
    assert parsed_df.first()[0] == {
        "a": "12345678.90",
        "b": "1e2",
        "c": "7\\",
        "d": '[-0.10,{"9":"1"}]',
        "e": '"1' * 20_000,
        "f": "-0",
    }


def test_returns_null_unless_payload_is_single_valid_json_object(spark):
    payloads_df = create_df(
        spark, "payload string", [(text,) for text in INVALID_JSON_OBJECTS]
    )
    is_parseable = (
        parse_json_fields(F.col("payload")).isNotNull()
        | infer_json_field_types(F.col("payload")).isNotNull()
    )
    assert collect_sorted_rows(payloads_df.where(is_parseable)) == []


def test_counts_are_rounded_without_float_precision_loss(spark, tmp_path):
    counts = ["9007199254740993.0", "2.49999999999999999", "-2.5"]
    files = {("lane", "exact"): [f'{{"shipments":{count}}}' for count in counts]}
    loaded_df = stage_load_lane(
        spark, write_inputs(tmp_path, stage_records=make_stage_records(files))
    )
    assert collect_sorted_rows(loaded_df, "shipments") == [
        (-3,),
        (2,),
        (9007199254740993,),
    ]
