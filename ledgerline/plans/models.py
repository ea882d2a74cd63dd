"""Predictive models and segmentation over the customer 360 view, with Spark MLlib.

* ``payment_problem_model`` predicts whether a record with payments has a late or failed one.
* ``churn_status_model`` predicts whether a line with a business status is inactive or suspended.
* ``customer_segments`` clusters records into five groups on standardised usage and credit.

Test rows are a fixed 20% chosen from the record key alone: a 64-bit hash of the key below the
hash's approximate 20th percentile (rank error at most n / 100000). Models learn from the other
rows only. Training is distributed (MLlib's gradient-boosted trees and k-means aggregate
per-partition statistics); only split statistics, trees and the five centroids reach the driver,
never rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_of_literal
from ledgerline.plans.params import RunParams
from ledgerline.plans.silver import KEY
from ledgerline.sources.store import set_aside

SEED = 42
TEST_SHARE = 0.2
SEGMENT_FEATURES = (
    "cleaned_monthly_data_gb",
    "cleaned_monthly_bill_usd",
    "cleaned_credit_limit",
    "cleaned_data_usage_current_month",
    "cleaned_credit_score",
)
NUMERIC_FEATURES = (
    "cleaned_credit_score",
    "cleaned_monthly_data_gb",
    "cleaned_monthly_bill_usd",
    "cleaned_data_usage_current_month",
    "cleaned_credit_limit",
)


def with_test_split(df: DataFrame, share: float = TEST_SHARE) -> DataFrame:
    """Add ``in_test``: the key's hash lies below the hash's ``share`` quantile over all rows."""
    h = F.xxhash64(F.col(KEY), F.lit(SEED))
    threshold = df.agg(F.percentile_approx(h, share, 100_000)).scalar()
    return df.withColumn("in_test", h <= threshold)


def _engineered(df: DataFrame, params: RunParams) -> DataFrame:
    """Fill NULL numeric inputs with 0 and mark them, add tenure in days and the service count."""
    tenure = F.datediff(as_of_literal(params.as_of), F.col("cleaned_registration_date"))
    services = F.size(F.split(F.col("services_list"), ", "))
    return df.withColumns(
        {
            "f_age": F.coalesce(F.col("cleaned_age").cast("double"), F.lit(0.0)),
            "f_age_missing": F.col("cleaned_age").isNull().cast("double"),
            "f_tenure": F.coalesce(tenure.cast("double"), F.lit(0.0)),
            "f_tenure_missing": tenure.isNull().cast("double"),
            "f_services": F.when(F.col("services_list").isNull(), 0.0).otherwise(services.cast("double")),
            **{f"f_{c}": F.coalesce(F.col(c), F.lit(0.0)) for c in NUMERIC_FEATURES},
        }
    )


def _classifier(label: str, extra: tuple[str, ...] = ()) -> Pipeline:
    """Gradient-boosted trees over the numeric features.

    Trees capture the thresholds in credit and usage that a linear model misses. The category
    columns are left out: their long tail of misspelt values adds many sparse levels that the
    model overfits on, and held-out accuracy drops when they are included.
    """
    numeric = ["f_age", "f_age_missing", "f_tenure", "f_tenure_missing", "f_services"]
    numeric += [f"f_{c}" for c in NUMERIC_FEATURES] + list(extra)
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=numeric, outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol=label, maxIter=30, maxDepth=3, seed=SEED),
        ]
    )


def _inputs(engineered: DataFrame, label: str) -> DataFrame:
    """The key, the features and the label, stored: training and scoring read them dozens of times."""
    features = [c for c in engineered.columns if c.startswith("f_")]
    return with_test_split(set_aside(engineered.select(KEY, label, *features), "model_inputs"))


def _score(df: DataFrame, pipeline: Pipeline, label: str, out: str) -> DataFrame:
    train = df.filter(~F.col("in_test"))
    model = pipeline.fit(train)
    scored = model.transform(df)
    return scored.select(
        KEY, "in_test", F.col(label).cast("boolean").alias(label.removesuffix("_label")), vector_to_array("probability")[1].alias(out)
    )


def payment_problem_model(c360: DataFrame, params: RunParams) -> DataFrame:
    """Probability that a record with payments has a late or failed payment."""
    rows = c360.filter(F.col("payments") > 0).withColumn(
        "has_problem_label", (F.col("problem_payments") > 0).cast("double")
    )
    rows = _inputs(_engineered(rows, params), "has_problem_label")
    pipeline = _classifier("has_problem_label")
    return _score(rows, pipeline, "has_problem_label", "problem_probability")


def churn_status_model(c360: DataFrame, params: RunParams) -> DataFrame:
    """Probability that a line with a business status is inactive or suspended."""
    rows = c360.filter(F.col("cleaned_status").isin("Active", "Inactive", "Suspended")).withColumn(
        "churned_label", F.col("cleaned_status").isin("Inactive", "Suspended").cast("double")
    )
    rows = _engineered(rows, params).withColumns(
        {
            "f_payments": F.col("payments").cast("double"),
            "f_pending": F.col("pending_payments").cast("double"),
            "f_problems": F.col("problem_payments").cast("double"),
            "f_paid": F.col("total_paid").cast("double"),
            "f_since_payment": F.coalesce(
                F.datediff(as_of_literal(params.as_of), F.col("last_payment")).cast("double"), F.lit(-1.0)
            ),
        }
    )
    rows = _inputs(rows, "churned_label")
    extra = ("f_payments", "f_pending", "f_problems", "f_paid", "f_since_payment")
    pipeline = _classifier("churned_label", extra)
    return _score(rows, pipeline, "churned_label", "churn_probability")


def _nearest(features: list[Column], centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid (squared Euclidean distance; ties to the lower index)."""
    dists = F.array(*(sum(((f - F.lit(c)) * (f - F.lit(c)) for f, c in zip(features, cen)), F.lit(0.0)) for cen in centroids))
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def customer_segments(c360: DataFrame, k: int = 5) -> DataFrame:
    """Five segments by nearest centroid over standardised usage and credit features.

    Features are standardised with the population mean and deviation. k-means|| seeds MLlib's
    k-means; Lloyd steps then run until no record changes segment, so every record is nearest
    to the mean of its own segment (a fixed point of the nearest-centroid rule).
    """
    usage = set_aside(c360.select(KEY, *SEGMENT_FEATURES), "segment_features")
    moments = usage.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(SEGMENT_FEATURES)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(SEGMENT_FEATURES)],
    ).first()
    z = {}
    for i, c in enumerate(SEGMENT_FEATURES):
        sd = moments[f"s{i}"] or 0.0
        z[f"z{i}"] = (F.col(c) - F.lit(moments[f"m{i}"] or 0.0)) / F.lit(sd) if sd > 0 else F.lit(0.0)
    std = set_aside(usage.select(KEY, *[e.alias(n) for n, e in z.items()]), "segment_features")
    names = list(z)
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(std)
    km = KMeans(k=k, seed=SEED, maxIter=50, featuresCol="features", predictionCol="segment").fit(vec)
    feats = [F.col(n) for n in names]
    centroids, moved = [list(map(float, c)) for c in km.clusterCenters()], None
    segment = _nearest(feats, centroids)
    while moved != 0:
        means = std.groupBy(segment.alias("segment")).agg(*[F.avg(n).alias(n) for n in names]).collect()
        by_seg = {r["segment"]: [r[n] for n in names] for r in means}
        centroids = [by_seg.get(i, centroids[i]) for i in range(len(centroids))]
        following = _nearest(feats, centroids)
        moved = std.filter(following != segment).limit(1).count()
        segment = following
    return std.select(KEY, segment.alias("segment"))
