"""List and decode workbooks on the executors, from a folder tree or a table of file contents.

Decoding produces a *decoded* table. Each file has one row with a null `row_no`, whose `problem`
is set if the file is unreadable, and one row per sheet row with its `texts` and `numbers`.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when
from pyspark.sql.pandas.types import from_arrow_schema

from stressledger.conventions import RESULT_SHEET
from stressledger.functions.paths import file_kind
from stressledger.functions.sql import aliased_exprs
from stressledger.operators.joins import lookup, prefilter_by_keys
from stressledger.session import (
    estimate_size_bytes,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from stressledger.sources import file_tasks, sheet_values
from stressledger.sources.filesystem import StoragePath
from stressledger.sources.scratch import materialize

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(file_tasks)
cloudpickle.register_pickle_by_value(sheet_values)

LISTING_TASK_ENTRIES = 5_000

# Below this size per shuffle partition, a table scan may have too little parallelism.
_SMALL_TABLE_BYTES = 16 * 2**20

# Each of these sizes corresponds to a few hundred workbooks.
_CONTENT_BYTES_PER_TASK = 2**20
_LISTING_BYTES_PER_PARTITION = 4 * 2**10


def list_files(
    spark: SparkSession, root: str, task_entries: int = LISTING_TASK_ENTRIES
) -> DataFrame:
    """List every file under `root` with its relative path `src_file`, `size_bytes` and `saved_at`.

    The tree is listed iteratively. Each pass distributes the folders left unvisited by the
    previous one across the cluster, so the number of passes is bounded by the tree depth.
    """
    list_partition = partial(
        file_tasks.list_folders, StoragePath(spark, root).uri(), task_entries
    )
    schema = from_arrow_schema(file_tasks.LISTING_SCHEMA, prefer_timestamp_ntz=True)
    folders = spark.sql("SELECT '' AS src_file")
    listings = []
    while True:
        listings.append(materialize(folders.mapInArrow(list_partition, schema)))
        pending_folders = listings[-1].where("is_folder").select("src_file")
        if pending_folders.isEmpty():
            return (
                reduce(DataFrame.union, listings)
                .where("NOT is_folder")
                .drop("is_folder")
            )
        folders = pending_folders.repartition(get_shuffle_partitions(spark), "src_file")


def unpack_workbooks(workbooks: DataFrame, root: str) -> None:
    """Write a table of archived workbooks to files under `root`."""
    target = StoragePath(workbooks.sparkSession, root)
    target.create()
    write_partition = partial(file_tasks.write_files, target.uri())
    written_df = workbooks.select("src_file", "file_bytes").mapInArrow(
        write_partition, "src_file string"
    )
    written_df.write.format("noop").mode("append").save()


def decode_workbooks(files: DataFrame, root: str | None = None) -> DataFrame:
    """Decode the result sheet of result files and the first sheet of all others.

    Content is read from files under `root` if given, otherwise from the `file_bytes` column. A
    small content table is repartitioned for parallelism; a large one is decoded without a shuffle.
    """
    spark = files.sparkSession
    sheet_col = when(file_kind("src_file") == "result", RESULT_SHEET).alias("sheet")
    input_df = files.select("src_file", sheet_col, *([] if root else ["file_bytes"]))
    if (
        not root
        and estimate_size_bytes(input_df)
        < get_shuffle_partitions(spark) * _SMALL_TABLE_BYTES
    ):
        input_df = input_df.repartition(
            estimate_num_partitions(input_df, _CONTENT_BYTES_PER_TASK), "src_file"
        )
    decode_partition = partial(
        file_tasks.decode_files, root and StoragePath(spark, root).uri()
    )
    return input_df.mapInArrow(
        decode_partition, from_arrow_schema(file_tasks.DECODED_SCHEMA)
    )


@dataclass(frozen=True)
class WorkbookTree:
    """One lab's files, stored in a folder tree or archived in a table."""

    listing: DataFrame
    root: str | None = None
    contents: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "WorkbookTree":
        return cls(list_files(spark, root), root=root)

    @classmethod
    def from_table(cls, workbooks: DataFrame) -> "WorkbookTree":
        size_expr = "bigint(length(file_bytes)) AS size_bytes"
        listing = materialize(workbooks.selectExpr("src_file", size_expr, "saved_at"))
        return cls(listing, contents=workbooks)

    def where(self, path_filter: Column) -> "WorkbookTree":
        """Filter the tree by a predicate on `src_file`, before any file content is transferred."""
        contents = None if self.contents is None else self.contents.where(path_filter)
        return WorkbookTree(self.listing.where(path_filter), self.root, contents)

    def decode(self, files: DataFrame) -> DataFrame:
        """Decode the given subset of the listing.

        Archived content is never shuffled for a join. It is prefiltered during the scan, and
        the few false positives are dropped after decoding.
        """
        paths = files.select("src_file")
        if self.contents is None:
            num_partitions = estimate_num_partitions(
                self.listing, _LISTING_BYTES_PER_PARTITION
            )
            return decode_workbooks(
                paths.repartition(num_partitions, "src_file"), self.root
            )
        decoded_df = decode_workbooks(
            prefilter_by_keys(self.contents, paths, ["src_file"])
        )
        return lookup(decoded_df, paths, ["src_file"], "left_semi")


def get_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the error message in `problem`."""
    return decoded_df.where("problem IS NOT NULL").select("src_file", "problem")


def to_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per cell, from A1 to the last non-empty row and column."""
    exploded_df = decoded_df.selectExpr(
        "*", "posexplode(texts) AS (position, cell_text)"
    )
    return exploded_df.selectExpr(
        "src_file",
        "row_no",
        "position + 1 AS col_no",
        "sheet",
        "cell_text",
        "numbers[position] AS cell_number",
    )


def to_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return *sheet rows*: `src_file`, `row_no`, and `cells` as a map of column number to text."""
    cells_expr = "map_from_arrays(sequence(1, size(texts)), texts) AS cells"
    return decoded_df.where("row_no IS NOT NULL").selectExpr(
        "src_file", "row_no", cells_expr
    )


def group_cells_into_rows(cells: DataFrame) -> DataFrame:
    """Aggregate cells into sheet rows. Group size is bounded by the sheet width."""
    return cells.groupBy("src_file", "row_no").agg(
        *aliased_exprs(
            cells="map_from_entries(sort_array(collect_list(struct(col_no, cell_text))))"
        )
    )


def drop_blank_rows(sheet_rows: DataFrame) -> DataFrame:
    """Drop sheet rows in which every cell is null."""
    return sheet_rows.where(expr("array_max(map_values(cells)) IS NOT NULL"))
