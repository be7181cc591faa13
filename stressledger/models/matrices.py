"""Distributed aggregation of a DataFrame into a small local matrix."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def gram_matrix(df: DataFrame, vector_sql: str, size: int) -> np.ndarray:
    """Return the sum of v v^T over all rows, where v is the array `vector_sql` of length `size`."""
    vectors = df.select(array_to_vector(expr(vector_sql)).alias("v"))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors), numCols=size)
    return matrix.computeGramianMatrix().toArray()
