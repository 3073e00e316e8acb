"""Pack documents into training sequences, splitting only those longer than a sequence.

A single packing plan for the whole corpus is computed from the length histogram. Each piece is
joined to its placement by its length rank, so no task processes more than a slice of the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayflow.llm.corpus import (
    materialize_bulk,
    repartition_if_small,
    get_shuffle_partitions,
    texts,
)
from quayflow.llm.packing_plan import Placement, plan_packing
from quayflow.llm.tokens import ID_BYTES, tokenize

_SLICES_PER_TASK = 4


def split_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``docs``, splitting those over ``capacity`` tokens into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and the packed ``ids``. A null or empty text produces one piece containing only ``end_id``.
    """
    num_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    start = F.col("piece").cast("long") * capacity
    piece_indices = F.sequence(F.lit(0), ((num_tokens - 1) / capacity).cast("int"))
    piece_bytes = capacity * ID_BYTES

    def split_ids(ids: Column) -> Column:
        return F.transform(
            piece_indices,
            lambda index: F.substring(ids, index * piece_bytes + 1, piece_bytes),
        )

    # Binding the ids to a lambda argument copies them out of the row once, not once per piece.
    pieces = F.transform(F.array("ids"), split_ids)[0]
    return (
        tokenize(texts(repartition_if_small(docs)), vocabulary, end_id)
        .select("doc_id", F.posexplode(pieces).alias("piece", "ids"))
        .select(
            "doc_id", "piece", start.alias("start"), num_tokens.alias("length"), "ids"
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_groups: int = 128,
    small_fraction: float = 1 / 3,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding a ``sequence_id`` and ``offset`` to each row.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Pieces in a
    sequence are contiguous from offset 0. Ties in length are broken by a hash of the row's columns,
    and duplicate rows are placed separately. Other columns are passed through, except that an
    existing ``sequence_id`` or ``offset`` is overwritten. See
    :func:`~quayflow.llm.packing_plan.plan_packing` for ``num_groups`` and ``small_fraction``.
    """
    materialized = materialize_bulk(pieces.drop("sequence_id", "offset"))
    length = F.col("length").cast("long")
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    hashable_columns = [
        f"`{name}`" for name, dtype in materialized.dtypes if "map<" not in dtype
    ]
    keyed = materialized.select(
        length, F.xxhash64(*hashable_columns).alias("order"), F.struct("*").alias("row")
    )
    placements = plan_packing(histogram, capacity, num_groups, small_fraction)
    relative_rank = F.col("rank") - F.col("first_rank")
    return _with_placement(_rank_by_length(keyed, histogram), placements).select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        (F.col("first_offset") + relative_rank % F.col("per_sequence") * length).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _rank_by_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank``, longest first, salting frequent lengths into several slices.

    The slice count is at most the number of distinct lengths plus a constant per shuffle partition.
    """
    spark = df.sparkSession
    target_slices = _SLICES_PER_TASK * get_shuffle_partitions(df)
    total_pieces = sum(histogram.values())
    total_tokens = sum(length * count for length, count in histogram.items())
    slice_counts = [
        (
            length,
            math.ceil(
                target_slices * count * max(1 / total_pieces, length / total_tokens)
            ),
        )
        for length, count in histogram.items()
    ]
    salted = df.join(
        _create_broadcast_df(spark, slice_counts, ["length", "slices"]), "length"
    ).withColumn("slice", F.pmod("order", "slices"))
    start_ranks, rank = [], 0
    slice_sizes = salted.groupBy("length", "slice").count().collect()
    for length, slice_id, count in sorted(slice_sizes, reverse=True):
        start_ranks.append((length, slice_id, rank))
        rank += count
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("order")) - 1
    )
    offsets = _create_broadcast_df(spark, start_ranks, ["length", "slice", "before"])
    return salted.join(offsets, ["length", "slice"]).withColumn(
        "rank", F.col("before") + rank_in_slice
    )


def _with_placement(ranked: DataFrame, placements: list[Placement]) -> DataFrame:
    """Range-join each rank to its placement, using equal-width rank bins as the join key."""
    bin_width = (
        sum(placement.pieces for placement in placements) // max(len(placements), 1) + 1
    )
    binned_placements = _create_broadcast_df(
        ranked.sparkSession, placements, Placement._fields
    ).selectExpr(
        "*",
        f"explode(sequence(first_rank DIV {bin_width}, (first_rank + pieces - 1) DIV {bin_width})) AS cell",
    )
    join_condition = (
        f"rank DIV {bin_width} = cell AND rank - first_rank BETWEEN 0 AND pieces - 1"
    )
    return ranked.join(F.broadcast(binned_placements), F.expr(join_condition))


def _create_broadcast_df(
    spark: SparkSession, rows: Sequence[tuple], column_names: Sequence[str]
) -> DataFrame:
    columns = [
        pa.array([row[index] for row in rows], pa.int64())
        for index in range(len(column_names))
    ]
    return F.broadcast(
        spark.createDataFrame(pa.table(columns, names=list(column_names)))
    )
