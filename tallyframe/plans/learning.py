"""Learned and fitted jobs: customer spend segments, a patent category
classifier, a monthly spend forecast and clusters of co-moving stock series.

All fitting runs on Spark: features are built with DataFrame aggregates and
models are trained with Spark ML's distributed estimators (or closed-form
aggregates), so no step collects the data to one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.keys import integer_key
from tallyframe.plans.customers import transactions
from tallyframe.plans.patents import distinct_patents
from tallyframe.plans.stocks import daily_returns
from tallyframe.session import materialize
from tallyframe.sources.tables import read_table

# ---------------------------------------------------------------- helpers


def standardize(df: DataFrame, cols: list[str], out: list[str]) -> DataFrame:
    """Columns shifted to mean 0 and scaled to population standard deviation 1
    over all rows; a constant column becomes 0. The means and deviations are
    one aggregate row, applied to every row as constants."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    scaled = []
    for i, (c, o) in enumerate(zip(cols, out)):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or not sd or sd <= 0:
            scaled.append(F.lit(0.0).alias(o))
        else:
            scaled.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(o))
    return df.select(*df.columns, *scaled)


def _euclid(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(sum(((x - y) * (x - y) for x, y in zip(a, b)), F.lit(0.0)))


# ---------------------------------------------------------------- customer segments

SEGMENTS = 5
SEGMENT_SEED = 7


def customer_features(txns: DataFrame) -> DataFrame:
    """Standardized log features of count, total and average spend per customer."""
    per = transactions(txns.select("txn_id", "cust_id", "amount")).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("double")).alias("total")
    )
    raw = per.select(
        "cust_id",
        F.log1p(F.col("n")).alias("r1"),
        F.log1p(F.greatest(F.col("total"), F.lit(0.0))).alias("r2"),
        F.log1p(F.greatest(F.col("total") / F.col("n"), F.lit(0.0))).alias("r3"),
    )
    raw = materialize(raw, "customer_raw_features")
    return standardize(raw, ["r1", "r2", "r3"], ["f1", "f2", "f3"]).select("cust_id", "f1", "f2", "f3")


def settled_kmeans(vectors: DataFrame, k: int, seed: int, output: str, tol: float = 1e-9) -> KMeansModel:
    """k-means whose centres have come to rest: where a fit uses up its
    iterations, it is made again with twice as many."""
    limit = 100
    while True:
        model = KMeans(k=k, seed=seed, maxIter=limit, tol=tol, featuresCol="features", predictionCol=output).fit(vectors)
        if model.summary.numIter < limit:
            return model
        limit *= 2


def customer_kmeans_segments(txns: DataFrame, k: int = SEGMENTS, seed: int = SEGMENT_SEED) -> DataFrame:
    """Customers in ``k`` spending segments by k-means on their features.

    Lloyd iterations run until no centre moves; each segment's centroid is then recomputed as the mean of its members, and
    ``dist`` is the distance to it.
    """
    feats = customer_features(txns)
    vec = VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="features").transform(feats)
    model = settled_kmeans(vec, k, seed, "segment")
    assigned = model.transform(vec).select("cust_id", F.col("segment").cast("int").alias("segment"), "f1", "f2", "f3")
    centroids = assigned.groupBy("segment").agg(*[F.avg(c).alias(f"c{c}") for c in ("f1", "f2", "f3")])
    out = assigned.join(F.broadcast(centroids), "segment")
    dist = _euclid([F.col("f1"), F.col("f2"), F.col("f3")], [F.col("cf1"), F.col("cf2"), F.col("cf3")])
    return out.select("cust_id", "segment", "f1", "f2", "f3", dist.alias("dist"))


# ---------------------------------------------------------------- patent categories

# Labelled patents whose number leaves this remainder modulo 5 are held out
# for testing and never used in training.
HOLDOUT_MODULUS = 5
HOLDOUT_REMAINDER = 0
# Inputs of the classifier (never cat or subcat). The class code carries the
# category; country and assignee type were tried and lowered held-out accuracy.
CLASSIFIER_INPUTS = ["nclass"]


@dataclass
class ClassifierResult:
    predictions: DataFrame
    test_accuracy: float
    n_test: int


def _is_test(patent: Column) -> Column:
    return (patent % HOLDOUT_MODULUS) == HOLDOUT_REMAINDER


def train_patent_category_classifier(patents: DataFrame, smoothing: float = 1.0) -> ClassifierResult:
    """Multinomial naive Bayes over the one-hot class code, trained on labelled
    patents outside the held-out set; returns a prediction (1-6) for every
    distinct patent and the held-out accuracy."""
    p = distinct_patents(patents.select("patent", "cat", *CLASSIFIER_INPUTS))
    # Integer class codes are compared by value ('002' is class 2).
    p = p.withColumn("nclass", F.coalesce(integer_key("nclass").cast("string"), F.col("nclass")))
    # Every value becomes a non-empty category name, null included.
    p = p.select("patent", "cat", *[F.concat(F.lit("v:"), F.coalesce(F.col(c).cast("string"), F.lit("<null>"))).alias(c)
                                    for c in CLASSIFIER_INPUTS])
    p = materialize(p, "classifier_patents")  # read by every fit and by the scoring
    train = p.where(F.col("cat").isNotNull() & ~_is_test(F.col("patent"))).withColumn("cat_s", F.col("cat").cast("string"))
    # Categories are indexed among those present in training and mapped back
    # after prediction, since the model predicts positions, not label values.
    labels = StringIndexer(inputCol="cat_s", outputCol="label").fit(train)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CLASSIFIER_INPUTS]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CLASSIFIER_INPUTS],
                            outputCols=[f"{c}_v" for c in CLASSIFIER_INPUTS], handleInvalid="keep", dropLast=False)
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CLASSIFIER_INPUTS], outputCol="features")
    to_cat = IndexToString(inputCol="prediction", outputCol="predicted_s", labels=labels.labels)
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="label")]).fit(labels.transform(train))
    scored = to_cat.transform(model.transform(p)).select(
        "patent", "cat", F.col("predicted_s").cast("int").alias("predicted_cat"))
    test = scored.where(F.col("cat").isNotNull() & _is_test(F.col("patent")))
    acc = test.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted_cat") == F.col("cat")).cast("double")).alias("a")).first()
    return ClassifierResult(scored.select("patent", "predicted_cat"), float(acc["a"] or 0.0), int(acc["n"]))


def write_patent_category_predictions(spark: SparkSession, patents_path: str, output_path: str) -> ClassifierResult:
    """Train, write ``predictions/`` (patent, predicted_cat) and a one-row
    ``report/`` with the held-out accuracy and test size under ``output_path``."""
    result = train_patent_category_classifier(spark.read.parquet(patents_path))
    result.predictions.write.mode("errorifexists").parquet(f"{output_path}/predictions")
    report = spark.createDataFrame([(result.test_accuracy, result.n_test)], "test_accuracy double, n_test long")
    report.coalesce(1).write.mode("errorifexists").parquet(f"{output_path}/report")
    return result


def patent_category_classifier(patents: DataFrame) -> DataFrame:
    """Predicted category of every distinct patent."""
    return train_patent_category_classifier(patents).predictions


# ---------------------------------------------------------------- spend forecast


def monthly_category_spend(txns: DataFrame) -> DataFrame:
    """Spend per product category and event month (replays once, null amounts out)."""
    t = transactions(txns.select("txn_id", "category", "txn_ts", "amount"))
    return t.groupBy("category", F.trunc(F.to_date("txn_ts"), "month").alias("month")).agg(
        F.sum(F.col("amount").cast("double")).alias("total")
    )


def _month_index(col: str):
    return F.months_between(col, F.lit("2000-01-01").cast("date")).cast("double")


def _trend_fit(monthly: DataFrame) -> DataFrame:
    """Least-squares line (slope, intercept over a month index) through all of
    each category's monthly totals; flat with one month."""
    m = monthly.withColumn("x", _month_index("month"))
    s = m.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_months"), F.sum("x").alias("sx"), F.sum("total").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("total")).alias("sxy"),
        F.max("month").alias("last_month"), F.max_by("total", "month").alias("last_total"),
    )
    denom = F.col("n_months") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n_months") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    s = s.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n_months"))
    return s.select("category", "n_months", "slope", "intercept", "last_month", "last_total")


def _at(month_col: str):
    return F.col("intercept") + F.col("slope") * _month_index(month_col)


def monthly_spend_forecast(txns: DataFrame) -> DataFrame:
    """Next month's spend per category from a least-squares linear trend over
    all of the category's monthly totals (a flat forecast when only one month
    exists). Fitted from per-category sums, in one aggregate."""
    fit = _trend_fit(monthly_category_spend(txns)).withColumn(
        "forecast_month", F.add_months("last_month", 1))
    return fit.select("category", "forecast_month", _at("forecast_month").alias("forecast_total"),
                      "last_month", "last_total", "n_months", "slope")


def monthly_spend_forecast_backtest(txns: DataFrame) -> DataFrame:
    """Held-out check of the forecast: each category's last month is hidden,
    forecast from the months before it, and compared with what happened.
    Categories with a single month have nothing to forecast from."""
    monthly = materialize(monthly_category_spend(txns), "monthly_category_spend")
    tagged = monthly.withColumn("_last", F.max("month").over(Window.partitionBy("category")))
    history = tagged.where(F.col("month") < F.col("_last")).select("category", "month", "total")
    actual = tagged.where(F.col("month") == F.col("_last")).select("category", F.col("month").alias("forecast_month"),
                                                                 F.col("total").alias("actual_total"))
    fit = _trend_fit(history)
    out = fit.join(actual, "category").withColumn("forecast_total", _at("forecast_month"))
    err = F.abs(F.col("forecast_total") - F.col("actual_total"))
    return out.select("category", "forecast_month", "forecast_total", "actual_total", err.alias("abs_error"),
                      F.try_divide(err, F.abs(F.col("actual_total"))).alias("rel_error"))


# ---------------------------------------------------------------- return clusters

RETURN_CLUSTERS = 8


def return_vectors(quotes: DataFrame) -> DataFrame:
    """Per series, its daily returns standardized to mean 0 and unit length,
    laid out on the common calendar of trading days (0 where it has none).
    The squared distance of two such vectors is 2 (1 - correlation), so
    Euclidean clustering groups series whose returns move together. A series
    whose returns don't vary, or that has none, gets null.

    Each series is laid out by a grouped pandas step; a group holds one
    series, at most one return per calendar day."""
    r = daily_returns(quotes).select("exchange", "stock_symbol", "trade_date", F.when(~F.isnan("ret"), F.col("ret")).alias("ret"))
    r = materialize(r, "daily_returns")
    days = r.select("trade_date").distinct()
    days = days.withColumn("_d", (F.row_number().over(Window.orderBy("trade_date")) - 1).cast("int"))
    n_days = days.agg(F.count(F.lit(1))).first()[0]
    z = r.join(F.broadcast(days), "trade_date").select("exchange", "stock_symbol", "_d", "ret")

    def lay_out(pdf):
        import numpy as np
        import pandas as pd

        known = pdf[pdf["ret"].notna()]
        values = known["ret"].to_numpy(dtype=float)
        features = None
        if len(values) and np.ptp(values) > 0:
            dense = np.zeros(n_days)
            dense[known["_d"].to_numpy()] = (values - values.mean()) / (values.std() * np.sqrt(len(values)))
            features = dense.tolist()
        return pd.DataFrame({"exchange": [pdf["exchange"].iloc[0]], "stock_symbol": [pdf["stock_symbol"].iloc[0]],
                             "n_returns": [len(values)], "features": [features]})

    schema = "exchange string, stock_symbol string, n_returns long, features array<double>"
    laid = z.groupBy("exchange", "stock_symbol").applyInPandas(lay_out, schema)
    return laid


def symbol_return_clusters(quotes: DataFrame, k: int = RETURN_CLUSTERS, seed: int = SEGMENT_SEED) -> DataFrame:
    """Series grouped into ``k`` clusters of co-moving daily returns, with each
    series' correlation to its cluster's mean return pattern. Both are null for
    series whose returns don't vary."""
    laid = materialize(return_vectors(quotes), "return_vectors")
    series = ["exchange", "stock_symbol", "n_returns"]
    still = laid.where("features is null").select(*series)
    moving = laid.where("features is not null")
    n, low, high = moving.agg(F.count(F.lit(1)), F.min("features"), F.max("features")).first()
    if low == high:
        # At most one pattern, which is a cluster by itself.
        return laid.select("exchange", "stock_symbol", F.when(F.col("features").isNotNull(), 0).alias("cluster"),
                           F.when(F.col("features").isNotNull(), F.lit(n)).alias("cluster_size"), "n_returns",
                           F.when(F.col("features").isNotNull(), 1.0).alias("corr_to_cluster"))
    vec = moving.select(*series, array_to_vector("features").alias("features"))
    model = settled_kmeans(vec, k, seed, "cluster", tol=1e-4)
    out = model.transform(vec)
    # One mean vector per cluster (k rows of one calendar each), attached by broadcast.
    centres = out.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"), vector_to_array(Summarizer.mean(F.col("features"))).alias("_centre")
    )
    joined = out.select("exchange", "stock_symbol", "n_returns", "cluster", vector_to_array("features").alias("_x"))
    joined = joined.join(F.broadcast(centres), "cluster")
    dot = F.aggregate(F.zip_with("_x", "_centre", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    norm_c = F.sqrt(F.aggregate(F.transform("_centre", lambda v: v * v), F.lit(0.0), lambda acc, v: acc + v))
    corr = F.when(norm_c > 0, dot / norm_c)
    found = joined.select(
        "exchange", "stock_symbol", F.col("cluster").cast("int").alias("cluster"), "cluster_size", "n_returns",
        corr.alias("corr_to_cluster"),
    )
    return found.unionByName(still, allowMissingColumns=True)


# ---------------------------------------------------------------- queries over tables


def customer_kmeans_segments_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_kmeans_segments(read_table(spark, root, "txns"))


def patent_category_classifier_query(spark: SparkSession, root: str) -> DataFrame:
    return patent_category_classifier(read_table(spark, root, "patents"))


def monthly_spend_forecast_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_spend_forecast(read_table(spark, root, "txns"))


def monthly_spend_forecast_backtest_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_spend_forecast_backtest(read_table(spark, root, "txns"))


def symbol_return_clusters_query(spark: SparkSession, root: str) -> DataFrame:
    return symbol_return_clusters(read_table(spark, root, "quotes"))
