"""Early failure prediction by logistic regression on planned stress and baseline measurements."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stressledger.functions.sql import aliased_exprs
from stressledger.models.evaluation import compute_roc_auc
from stressledger.models.features import BASELINE_FEATURES, with_scaled_inputs
from stressledger.sources.scratch import materialize

# L2 penalty strength as an equivalent number of devices, so it weakens as the training set grows.
_PRIOR_DEVICES = 10


def early_failure_classifier(
    lifetimes: DataFrame,
    features: DataFrame,
    early_hours: float = 500,
    test_from: str = "2023-01-01",
) -> DataFrame:
    """Return each device's `fold`, `early_failure` label and predicted `risk` of early failure.

    The model and the feature scaling are fitted only on labelled devices that started before
    `test_from`. Devices censored before `early_hours` have a null label.
    """
    label_sql = f"""CASE WHEN failed AND hours <= {early_hours} THEN true
                     WHEN hours >= {early_hours} THEN false END"""
    fold_sql = f"if(first_date < DATE'{test_from}', 'train', 'test')"
    devices = materialize(
        lifetimes.join(features, "device_id").select(
            "device_id",
            *aliased_exprs(fold=fold_sql, early_failure=label_sql),
            *BASELINE_FEATURES,
        )
    )
    is_training = "fold = 'train' AND early_failure IS NOT NULL"
    class_counts = dict(
        devices.where(is_training).groupBy("early_failure").count().collect()
    )
    if len(class_counts) < 2:
        return devices.withColumn("risk", lit(0.5))

    scaled = with_scaled_inputs(devices, BASELINE_FEATURES, is_training)
    vectors = scaled.withColumn("features", array_to_vector("x"))
    training = vectors.where(is_training).selectExpr(
        "features", "double(early_failure) AS label"
    )
    model = LogisticRegression(
        regParam=_PRIOR_DEVICES / sum(class_counts.values())
    ).fit(training)
    # Round for reproducibility: the last digits depend on task completion order.
    risk = F.round(vector_to_array("probability")[1], 6)
    return model.transform(vectors).select(*devices.columns, risk.alias("risk"))


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Compare the ROC AUC of the model and of baseline drain leakage on labelled test devices."""
    holdout = predictions.where("fold = 'test' AND early_failure IS NOT NULL")
    rankings_sql = (
        "stack(2, 'model', risk, 'fresh_leakage', idss_600v) AS (ranking, score)"
    )
    return compute_roc_auc(
        holdout.selectExpr(rankings_sql, "early_failure AS failed"), "ranking"
    )
