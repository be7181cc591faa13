"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stressledger.schemas import SOURCE_SCHEMAS

# Marker file created in a table's folder once the write has committed.
SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `rows` and return a DataFrame that reads the written files."""
    rows.write.mode("overwrite").option(_SUCCESS_MARKER_CONF, True).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
