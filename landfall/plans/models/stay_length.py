"""Predict length of stay from features available at arrival time."""

import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date
from landfall.functions.sqltext import exprs, literal
from landfall.operators.snapshots import checkpoint, create_snapshot
from landfall.plans.records.versions import current_records
from landfall.plans.travel.stays import IS_COMPLETED_STAY

STAY_FEATURES = {
    "admission_class": "visatype",
    "visa_category": "string(visa_type)",
    "travel_mode": "string(arrival_mode)",
    "class_and_mode": "concat_ws('/', visatype, arrival_mode)",
    "residence": "string(residence_code)",
    "age_band": "string(age DIV 10)",
}

_HASH_BUCKETS = 1024
# Regularization strength: a feature value seen in this many stays has its effect roughly halved.
_PRIOR_STAYS = 5


def predict_stay_length(arrivals: DataFrame, from_date: datetime.date) -> DataFrame:
    """Return actual and predicted stay lengths in days for records on or after `from_date`.

    Trains a ridge regression of ln(1 + days) on earlier records. Features are hashed, so null and
    unseen codes need no special handling. Stays with identical features are pre-aggregated into
    one weighted row, which gives the same fit from far fewer rows.
    """
    records = checkpoint(
        current_records(arrivals)
        .filter(is_known_date("arrival_date"))
        .selectExpr(
            "cicid",
            f"arrival_date < {literal(from_date)} AS is_training",
            f"IF({IS_COMPLETED_STAY}, datediff(departure_date, arrival_date), NULL) AS actual_days",
            *(f"{expr} AS {name}" for name, expr in STAY_FEATURES.items()),
        )
    )
    holdout = records.filter("NOT is_training")
    training = create_snapshot(
        records.filter("is_training AND actual_days IS NOT NULL")
        .groupBy(*STAY_FEATURES)
        .agg(*exprs("avg(log1p(actual_days)) AS label", "count(*) AS stays")),
        stays="sum(stays)",
        lowest="coalesce(min(label), 0)",
        highest="coalesce(max(label), 0)",
    )
    min_label = training.measures["lowest"]
    max_label = training.measures["highest"]
    if max_label - min_label < 1e-9:
        scored = holdout.selectExpr("*", f"{literal(min_label)} AS prediction")
    else:
        hasher = FeatureHasher(
            inputCols=list(STAY_FEATURES),
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
        )
        regression = LinearRegression(
            weightCol="stays",
            regParam=_PRIOR_STAYS / training.measures["stays"],
            standardization=False,
            solver="normal",
        )
        scored = regression.fit(hasher.transform(training.frame)).transform(
            hasher.transform(holdout)
        )
    clipped_expr = (
        f"least(greatest(prediction, {literal(min_label)}), {literal(max_label)})"
    )
    return scored.selectExpr(
        "cicid", "actual_days", f"expm1({clipped_expr}) AS predicted_days"
    )
