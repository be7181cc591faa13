"""Resumable, chunked ingestion of a large workbook tree into a table of cells."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stressledger.functions.paths import file_kind
from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.operators.joins import lookup, anti_join
from stressledger.operators.series import with_row_index
from stressledger.schemas import CELLS_SCHEMA
from stressledger.sources.catalog import filter_lab_files
from stressledger.sources.filesystem import StoragePath
from stressledger.sources.scratch import materialize, scratch_scope
from stressledger.sources.sheet_values import XLRD_MISSING_MESSAGE
from stressledger.sources.tables import SUCCESS_MARKER, read_tables, write_table
from stressledger.sources.workbooks import WorkbookTree, to_cells

_LOAD_RECORD_SCHEMA = "src_file string, kind string, status string, problem string"
_IS_FINAL_SQL = f"problem IS DISTINCT FROM {sql_literal(XLRD_MISSING_MESSAGE)}"


def _build_load_records(decoded: DataFrame) -> DataFrame:
    files = decoded.where("row_no IS NULL").withColumn("kind", file_kind("src_file"))
    status = "if(problem IS NULL, 'loaded', 'unreadable') AS status"
    return files.selectExpr("src_file", "kind", status, "problem")


def _decode_chunk(
    tree: WorkbookTree, queue: DataFrame, start: int, chunk_size: int
) -> DataFrame:
    """Decode one chunk of the queue, filtering by path range so the scan can skip other files."""
    files = queue.where(f"row_index >= {start} AND row_index < {start + chunk_size}")
    min_path, max_path = files.selectExpr("min(src_file)", "max(src_file)").first()
    return materialize(
        tree.where(col("src_file").between(min_path, max_path)).decode(files)
    )


class CellStore:
    """Cell table in which each chunk writes `cells/<n>`, then `records/<n>` (one row per file).

    A chunk is committed only once its load records are fully written. Cells from a chunk that was
    interrupted earlier are never read; the next chunk reuses its number and overwrites them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def cells(self) -> DataFrame:
        """Return the cells of all committed chunks."""
        return read_tables(self.spark, self._folders("cells"), CELLS_SCHEMA)

    def records(self) -> DataFrame:
        """Return the load record of each attempted file, with status "loaded" or "unreadable"."""
        finalized = self._attempts().where(_IS_FINAL_SQL)
        retryable = self._attempts().where(f"NOT ({_IS_FINAL_SQL})").distinct()
        return finalized.union(anti_join(retryable, finalized, ["src_file"]))

    def load(
        self,
        tree: WorkbookTree,
        portions: int = 1,
        should_stop: Callable[[int], bool] | None = None,
    ) -> int:
        """Decode the files without a final load record and return how many were finalized.

        A file that failed only because `xlrd` is missing is recorded but retried on every load.
        `portions` sets the number of chunks; more chunks lose less work when interrupted.
        `should_stop` is called before each chunk is committed, with the number completed so far.
        """
        with scratch_scope(self.spark):
            finalized = self._attempts().where(_IS_FINAL_SQL)
            unprocessed = anti_join(
                filter_lab_files(tree.listing), finalized, ["src_file"]
            )
            pending = materialize(unprocessed.select("src_file"))
            n_files, n_finalized = pending.count(), 0
            if not n_files:
                return 0
            queue = materialize(with_row_index(pending, ["src_file"]))
            chunk_size = ceil(n_files / portions)
            for n_completed, start in enumerate(range(0, n_files, chunk_size)):
                with scratch_scope(self.spark):
                    chunk_id = len(self._portions())
                    decoded = _decode_chunk(tree, queue, start, chunk_size)
                    write_table(to_cells(decoded), f"{self.path}/cells/{chunk_id}")
                    if should_stop and should_stop(n_completed):
                        break
                    records = write_table(
                        _build_load_records(decoded), f"{self.path}/records/{chunk_id}"
                    )
                    n_finalized += records.where(_IS_FINAL_SQL).count()
            return n_finalized

    def inventory(self) -> DataFrame:
        """Return each file's load record with its total and non-null cell counts."""
        count_exprs = aliased_exprs(n_cells="count(*)", n_filled="count(cell_text)")
        cell_counts = self.cells().groupBy("src_file").agg(*count_exprs)
        return lookup(
            self.records().drop("problem"), cell_counts, ["src_file"], "left"
        ).fillna(0)

    def _attempts(self) -> DataFrame:
        return read_tables(self.spark, self._folders("records"), _LOAD_RECORD_SCHEMA)

    def _portions(self) -> list[str]:
        return StoragePath(self.spark, f"{self.path}/records").subfolders_holding(
            SUCCESS_MARKER
        )

    def _folders(self, table: str) -> list[str]:
        return [f"{self.path}/{table}/{chunk_id}" for chunk_id in self._portions()]
