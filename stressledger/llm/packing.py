"""Pack tokenized documents into training sequences, splitting only those that exceed capacity."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    when,
)

from stressledger.llm.bpe import BytePairTokenizer
from stressledger.llm.packing_plan import Placement, plan_packing
from stressledger.llm.tasks import (
    iter_texts,
    broadcast_model,
    split_batches_by_size,
    temp_column_name,
    utf8,
    with_struct_fields,
)
from stressledger.session import get_shuffle_partitions
from stressledger.sources.scratch import materialize
from stressledger.sources.tables import create_local_dataframe

_TOKEN_ID_BYTES = 4
_SALT_BUCKETS_PER_TASK = 4


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer: BytePairTokenizer,
    capacity: int,
    eos_id: int,
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split into full `capacity` pieces plus a remainder.

    The text column is replaced by `piece` (zero-based index), `start` (token offset), `length` and
    `ids` (little-endian 32-bit integers). Existing columns with those names are overwritten. A null
    or empty text yields one piece containing only the EOS token. Duplicate rows each produce their
    own pieces.
    """
    broadcast_tokenizer = broadcast_model(docs_df.sparkSession, tokenizer)

    def encode_pieces(document: str) -> list[bytes]:
        token_ids = np.append(
            broadcast_tokenizer.value.encode(document), np.int32(eos_id)
        ).astype("<u4")
        return [
            token_ids[start : start + capacity].tobytes()
            for start in range(0, len(token_ids), capacity)
        ]

    @arrow_udf("array<binary>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches_by_size(batches):
            yield pa.array(map(encode_pieces, iter_texts(texts)), pa.list_(pa.binary()))

    piece_col = temp_column_name()
    ids_col = temp_column_name()
    exploded_df = docs_df.select(
        "*", posexplode(tokenize(utf8(text))).alias(piece_col, ids_col)
    ).drop(text)
    pieces_df = exploded_df.withColumns(
        {
            "piece": col(piece_col),
            "start": col(piece_col).cast("long") * capacity,
            "length": (F.length(ids_col) / _TOKEN_ID_BYTES).cast("long"),
            "ids": col(ids_col),
        }
    )
    return pieces_df.drop(piece_col, ids_col)


def _rank_within_lengths(
    pieces_df: DataFrame, length_counts: dict[int, int]
) -> DataFrame:
    """Assign a zero-based `rank` to the pieces of each length, using salting to handle skew.

    Frequent lengths are split into salt buckets (`stripe`). Each bucket is ranked independently
    and then offset by the row count of the preceding buckets. The total number of buckets is at
    most the number of distinct lengths plus a few per task.
    """
    spark = pieces_df.sparkSession
    rows_per_bucket = (
        sum(length_counts.values())
        // (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark))
        + 1
    )
    buckets_per_length = [
        (length, -(-count // rows_per_bucket))
        for length, count in length_counts.items()
    ]
    salted_df = pieces_df.join(
        broadcast(
            create_local_dataframe(spark, buckets_per_length, "length long, n long")
        ),
        "length",
    )
    salted_df = salted_df.withColumn("stripe", expr("pmod(xxhash64(row_id), n)"))

    bucket_offsets, running_totals = [], Counter()
    for length, bucket, count in sorted(
        salted_df.groupBy("length", "stripe").count().collect()
    ):
        bucket_offsets.append((length, bucket, running_totals[length]))
        running_totals[length] += count
    offsets_df = broadcast(
        create_local_dataframe(
            spark, bucket_offsets, "length long, stripe long, earlier long"
        )
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "stripe").orderBy("row_id")) - 1
    )
    return salted_df.join(offsets_df, ["length", "stripe"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    large_fraction: float = 0.25,
    n_groups: int = 512,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` based on its `length` (1 to `capacity`).

    Sequences are numbered from 0 and filled contiguously. A single global plan is built from the
    row count per length (see `plan_packing`), and each row looks up its placement by its rank among
    rows of the same length. The assignment among equal-length rows depends on their input position.
    Duplicate rows are placed separately, and empty input produces empty output. Existing
    `sequence_id` and `offset` columns are overwritten; all other columns are preserved.
    """
    indexed_df = materialize(
        pieces_df.select(
            struct("*").alias("source"),
            col("length").cast("long").alias("length"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(indexed_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )
    plan_df = create_local_dataframe(
        pieces_df.sparkSession,
        plan_packing(length_counts, capacity, large_fraction, n_groups),
        ", ".join(f"{field} long" for field in Placement._fields),
    )
    joined_df = _rank_within_lengths(indexed_df, length_counts).join(
        broadcast(plan_df), "length"
    )
    placement_col = temp_column_name()
    packed_df = joined_df.where("rank >= first_rank AND rank < end_rank").select(
        "source.*",
        expr(
            """struct(
            first_sequence + (rank - first_rank) div per_sequence AS sequence_id,
            first_offset + (rank - first_rank) % per_sequence * length AS offset)"""
        ).alias(placement_col),
    )
    return with_struct_fields(packed_df, col(placement_col)).drop(placement_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence, with their `offsets`."""
    sorted_parts = expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.offset AS offsets",
        )
    )
