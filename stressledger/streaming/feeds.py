"""Sources for the streaming jobs."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stressledger.operators.joins import selective_semi_join
from stressledger.session import run_concurrently
from stressledger.sources.filesystem import StoragePath
from stressledger.sources.scratch import materialize
from stressledger.sources.tables import SUCCESS_MARKER, write_table
from stressledger.streaming.live_table import LiveTable


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a landing folder, up to `max_files` per trigger."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.load(
        folder, "parquet", schema, recursiveFileLookup=True, **options
    )


def read_folder_stream(spark: SparkSession, root: str) -> DataFrame:
    """Emit one row containing `root` per trigger, prompting `LiveReadings` to poll for new files.

    Spark's built-in file source is unsuitable: it skips empty files and names that start with "_"
    or ".", never rereads a partially written file, and lists the tree on a single machine.
    """
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return rate_stream.select(lit(root).alias("root"))


def _build_time_range_filters(
    tables: Sequence[DataFrame], num_ranges: int
) -> list[str]:
    """Return predicates that split the tables' `saved_at` span evenly, open-ended at both ends."""
    timestamps = reduce(DataFrame.union, (table.select("saved_at") for table in tables))
    min_ts, max_ts = timestamps.selectExpr("min(saved_at)", "max(saved_at)").first()
    if min_ts is None:
        return []
    boundaries = [
        min_ts + (max_ts - min_ts) * index / num_ranges
        for index in range(1, num_ranges)
    ]
    upper_bound_filters = [
        "false",
        *(f"saved_at < TIMESTAMP_NTZ'{boundary}'" for boundary in boundaries),
        "true",
    ]
    return [f"NOT ({start}) AND {end}" for start, end in pairwise(upper_bound_filters)]


def _filter_undelivered_rows(source_df: DataFrame, landing_dir: str) -> DataFrame:
    """Return rows not yet in the landing folder, matched by content hash rather than timestamp."""
    landed_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
        landing_dir, recursiveFileLookup=True
    )
    source_df, landed_df = (
        df.selectExpr("*", "xxhash64(*) AS _content") for df in (source_df, landed_df)
    )
    join_keys = ["src_file", "_content"]
    missing_keys = materialize(
        source_df.select(*join_keys).subtract(landed_df.select(*join_keys))
    )
    return materialize(
        selective_semi_join(source_df, missing_keys, join_keys).drop("_content")
    )


def replay(
    job: LiveTable, tables: Sequence[DataFrame], num_deliveries: int = 3
) -> DataFrame:
    """Replay archived tables through a streaming job in `saved_at` order and return its table.

    This backfills a new live table. Rows are delivered to `<store>/landing/<n>`, one folder per
    source, one time range at a time; the job starts for each delivery and stops once caught up.
    Rerunning after an interruption, or on tables with new rows, delivers only the missing rows.
    """
    spark = job.spark
    landing_dirs = [
        f"{job.store}/landing/{source_id}" for source_id in range(len(tables))
    ]
    completed_deliveries = [
        StoragePath(spark, path).subfolders_holding(SUCCESS_MARKER)
        for path in landing_dirs
    ]
    pending_dfs = [
        _filter_undelivered_rows(table, landing_dir) if names else table
        for table, landing_dir, names in zip(tables, landing_dirs, completed_deliveries)
    ]
    num_completed = max(
        (int(name) + 1 for names in completed_deliveries for name in names), default=0
    )
    time_filters = dict(
        enumerate(
            _build_time_range_filters(
                pending_dfs, max(num_deliveries - num_completed, 1)
            ),
            num_completed,
        )
    )
    run_concurrently(
        spark,
        *(
            partial(
                write_table,
                df.where(time_filter),
                f"{job.store}/due/{source_id}-{delivery_id}",
            )
            for source_id, df in enumerate(pending_dfs)
            for delivery_id, time_filter in time_filters.items()
        ),
    )

    def process_available_data() -> None:
        streams = (
            read_landing_stream(spark, path, df.schema)
            for path, df in zip(landing_dirs, tables)
        )
        job.start(*streams).awaitTermination()

    for landing_dir in landing_dirs:
        StoragePath(spark, landing_dir).create()
    if num_completed:
        process_available_data()
    for delivery_id in time_filters:
        for source_id, landing_dir in enumerate(landing_dirs):
            staging_path = StoragePath(
                spark, f"{job.store}/due/{source_id}-{delivery_id}"
            )
            staging_path.move_to(f"{landing_dir}/{delivery_id}")
        process_available_data()
    return job.read()
