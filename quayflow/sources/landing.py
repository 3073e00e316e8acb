"""Write CSV landing files losslessly and read them with a declared schema."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayflow.functions.conversions import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    TIME_PATTERN,
    cast_if_matches,
)
from quayflow.runtime import run_concurrently
from quayflow.sources.files import CommitLog

# Maps each raw table to its landing folder.
LANDING_FOLDERS = {
    "raw_shipments": "shipments_csv",
    "raw_customers": "customers_csv",
    "raw_ports": "ports_csv",
    "raw_events": "shipment_events_csv",
}

# Fields may contain line breaks, so files are not splittable and must stay small.
ROWS_PER_FILE = 1_000_000

_TYPE_PATTERNS = {
    "double": rf"{DECIMAL_PATTERN}|NaN|[+-]?Infinity",
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{DATE_PATTERN}T{TIME_PATTERN}Z?",
}

_CSV_OPTIONS = {
    "quote": '"',
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    # By default Spark also reads "" as null. Using Unicode noncharacters as the null sentinel
    # means that only unquoted empty fields are read as null.
    "nullValue": "\ufdd0\ufdef",
    "columnNameOfCorruptRecord": "_misshapen",
}


def write_landing(
    spark: SparkSession, root: str, datasets: Mapping[str, DataFrame]
) -> None:
    """Export ``datasets``, keyed by folder name, as CSV with a header in every file.

    The folders are written concurrently to a new versioned path and replace the previous export
    atomically, so readers never see a partial export or a mix of versions.
    """
    commit_log = CommitLog(spark, f"{root}/_journal")
    version = commit_log.last_number() + 1
    export_dir = f"v{version}-{uuid.uuid4().hex[:12]}"
    run_concurrently(
        *[
            partial(
                df.write.options(**_CSV_WRITE_OPTIONS).csv,
                f"{root}/{export_dir}/{folder}",
            )
            for folder, df in datasets.items()
        ]
    )
    commit_log.write(version, {"export": export_dir})


def resolve_landing_path(spark: SparkSession, root: str, folder: str) -> str:
    """Return the path of ``folder`` in the latest export, or under ``root`` if there is none."""
    commit_log = CommitLog(spark, f"{root}/_journal")
    export_dir = commit_log.read(commit_log.last_number()).get("export")
    return f"{root}/{export_dir}/{folder}" if export_dir else f"{root}/{folder}"


def read_landing(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers as ``file_name``, the declared columns and ``corrupt_line``.

    See :func:`parse_lines` for what counts as malformed. If a malformed record has the right number
    of fields, ``corrupt_line`` is re-serialized from them, so quoting may differ from the file's.
    """
    raw_df = spark.read.csv(
        path,
        _to_string_schema(schema),
        header=True,
        multiLine=True,
        lineSep="\n",
        **_CSV_READ_OPTIONS,
    )
    record_text = F.coalesce(
        "_misshapen", F.to_csv(F.struct(*schema.names), _CSV_OPTIONS)
    )
    with_file_name_df = raw_df.select("*", "_metadata.file_name")
    return _apply_schema(with_file_name_df, schema, record_text, ["file_name"])


def parse_lines(
    lines_df: DataFrame, schema: StructType, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line_text`` into the declared columns and ``corrupt_line``.

    ``passthrough_columns`` are retained unchanged. A line is malformed if it has the wrong number
    of fields, or an unparseable number, date or timestamp. Its other fields keep their values and
    ``corrupt_line`` holds the raw text. Unquoted empty fields are null, quoted ones are empty
    strings, and whitespace is not trimmed.
    """
    parsed_record = F.from_csv(
        "line_text", _to_string_schema(schema), _CSV_READ_OPTIONS
    )
    # Expand the struct with a generator so downstream filters don't re-parse the line per field.
    raw_df = lines_df.select(
        *passthrough_columns, "line_text", F.inline(F.array(parsed_record))
    )
    return _apply_schema(raw_df, schema, F.col("line_text"), passthrough_columns)


def _to_string_schema(schema: StructType) -> str:
    return ", ".join(f"`{name}` string" for name in [*schema.names, "_misshapen"])


def _cast_field(field: StructField) -> Column:
    data_type = field.dataType.simpleString()
    return cast_if_matches(F.col(field.name), _TYPE_PATTERNS[data_type], data_type)


def _apply_schema(
    raw_df: DataFrame,
    schema: StructType,
    record_text: Column,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    fields_to_cast = [
        field for field in schema if field.dataType.simpleString() != "string"
    ]
    cast_aliases = {field.name: f"_typed_{field.name}" for field in fields_to_cast}
    cast_failures = [
        F.expr(f"`{name}` != '' AND `{alias}` IS NULL")
        for name, alias in cast_aliases.items()
    ]
    is_malformed = reduce(or_, cast_failures, F.isnotnull("_misshapen"))
    return raw_df.withColumns(
        {cast_aliases[field.name]: _cast_field(field) for field in fields_to_cast}
    ).select(
        *passthrough_columns,
        *[
            F.col(cast_aliases[name]).alias(name) if name in cast_aliases else name
            for name in schema.names
        ],
        F.when(is_malformed, record_text).alias("corrupt_line"),
    )
