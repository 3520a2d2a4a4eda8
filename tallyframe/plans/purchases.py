"""What customers buy together, what they may buy next, and whether they will.

Customer ids and products are compared as exact text. A purchase is a
transaction with an amount above 0; refunds and rows without an amount are none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.joins import broadcast_if_small
from tallyframe.operators.ranking import top_k_per_group
from tallyframe.session import materialize
from tallyframe.sources.tables import read_table


def is_purchase() -> Column:
    """Whether a row's amount is above 0; a NaN amount isn't."""
    return (F.col("amount") > 0) & ~F.isnan("amount")


# ---------------------------------------------------------------- products bought together


def product_sets(baskets: DataFrame) -> DataFrame:
    """``(set, products, n)``: every different set in column ``products``, numbered,
    and how many baskets hold just that. Equal baskets then cost no more than one."""
    sets = baskets.where(F.size("products") > 0).groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    return materialize(sets.withColumn("set", F.monotonically_increasing_id()), "product-sets")


def pairs_in_sets(sets: DataFrame) -> DataFrame:
    """``(product, other, n_both)`` of every two products that share a set, once
    each way."""
    first = sets.where(F.size("products") > 1).select("n", "products", F.posexplode("products").alias("at", "product"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    once = first.select("n", "product", F.explode(later).alias("other")).groupBy("product", "other").agg(F.sum("n").alias("n_both"))
    ways = F.array(F.struct("product", "other"), F.struct(F.col("other").alias("product"), F.col("product").alias("other")))
    return once.select(F.explode(ways).alias("way"), "n_both").select("way.*", "n_both")


def with_own_counts(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds in how many sets each product of a pair is."""
    counts = sets.select("n", F.explode("products").alias("product")).groupBy("product").agg(F.sum("n").alias("n_product"))
    counts, _ = broadcast_if_small(counts)
    return pairs.join(counts, "product").join(counts.toDF("other", "n_other"), "other")


def product_basket_rules(txns: DataFrame) -> DataFrame:
    """For every two products that some customer id bought on one day: how many
    baskets hold both, and how much more often than by chance.

    A basket holds at most the catalogue, whatever its number of rows, and a busy
    id has one for every day, so its rows are spread over tasks.
    """
    baskets = txns.where(is_purchase()).groupBy("cust_id", F.to_date("txn_ts")).agg(F.sort_array(F.collect_set("product")).alias("products"))
    sets = product_sets(baskets)
    all_baskets = F.lit(sets.agg(F.sum("n")).first()[0] or 0).cast("double")
    rules = with_own_counts(pairs_in_sets(sets), sets)
    return rules.select(
        "product", "other", "n_both", "n_product", "n_other",
        (F.col("n_both") / all_baskets).alias("support"),
        (F.col("n_both") / F.col("n_product")).alias("confidence"),
        (F.col("n_both") * all_baskets / (F.col("n_product").cast("double") * F.col("n_other"))).alias("lift"),
    )


# ---------------------------------------------------------------- recommendations


def product_recommendations(txns: DataFrame, k: int = 5, neighbours: int = 50) -> DataFrame:
    """Up to ``k`` products for every customer id in ``txns`` that it hasn't bought,
    best first: ``cust_id, rank, product, score``.

    Two products are alike if the same customers buy them (the cosine of their
    sets of buyers). A product's score is how alike it is to all that the customer
    bought, each of which speaks for its ``neighbours`` closest products. Ids for
    which that gives too few, such as those with refunds only, are filled up with
    the most bought products, at score 0. An id that bought everything gets none.

    Stored sets of products take many times more memory than disk, by which Spark
    judges them, so joins with them are told not to broadcast them.
    """
    owned = txns.groupBy("cust_id").agg(F.sort_array(F.collect_set(F.when(is_purchase(), F.col("product")))).alias("products"))
    owned = materialize(owned, "products-owned")
    sets = product_sets(owned)
    alike = with_own_counts(pairs_in_sets(sets), sets).select(
        "product", "other", (F.col("n_both") / F.sqrt(F.col("n_product").cast("double") * F.col("n_other"))).alias("alike"))
    closest = materialize(top_k_per_group(alike, ["product"], [F.desc("alike"), F.col("other")], neighbours).drop("rank"), "product-neighbours")
    closest, _ = broadcast_if_small(closest)

    # Scores depend on the set alone, so each different set is scored once.
    members = sets.select("set", F.explode("products").alias("product"))
    scored = members.join(closest, "product").groupBy("set", F.col("other").alias("product")).agg(F.sum("alike").alias("score"))
    best = top_k_per_group(scored.join(members.hint("merge"), ["set", "product"], "left_anti"), ["set"], [F.desc("score"), F.col("product")], k)
    best = best.groupBy("set").agg(F.array_sort(F.collect_list(F.struct("rank", "product", "score"))).alias("best"))
    best = best.join(sets.hint("merge"), "set").select("products", "best")

    none = F.array().cast("array<struct<rank: int, product: string, score: double>>")
    rows = materialize(owned.join(best.hint("merge"), "products", "left").withColumn("best", F.coalesce("best", none)), "products-recommended")

    # As many popular products as the fullest of the unfilled ids needs to find `k` new ones among them.
    most = rows.where(F.size("best") < k).agg(F.max(F.size("products") + F.size("best"))).first()[0]
    sold = sets.select("n", F.explode("products").alias("product")).groupBy("product").agg(F.sum("n").alias("n"))
    popular = [r["product"] for r in sold.orderBy(F.desc("n"), "product").limit(k + most).collect()] if most is not None else []
    rest = F.array_except(F.array_except(F.lit(popular).cast("array<string>"), "products"), F.transform("best", lambda b: b["product"]))
    fill = F.transform(F.slice(rest, 1, k - F.size("best")), lambda p, i: F.struct((i + F.size("best") + 1).alias("rank"), p.alias("product"), F.lit(0.0).alias("score")))
    return rows.select("cust_id", F.explode(F.concat("best", fill)).alias("b")).select("cust_id", "b.*")


# ---------------------------------------------------------------- chance of buying next month


@dataclass(frozen=True)
class PurchasePrediction:
    """Chances per customer id, and their mean squared error on the last month
    beside that of the best single figure for all ids."""

    chances: DataFrame
    month: str
    n_tested: int
    error: float | None
    error_of_share: float | None


def _month(at: Column | str) -> Column:
    """Calendar months since the year 0."""
    return (F.year(at) * 12 + F.month(at) - 1).cast("int")


def _habit(months: Column, before: Column | int) -> Column:
    """What is known of a customer's habit before a month: in what share of the
    months since its first it bought (in eighths), in how many, and how long ago
    last (both up to 3). Null for ids without an earlier month."""
    seen = F.filter(months, lambda m: m < before)
    known, ago = F.size(seen), F.lit(before) - 1 - F.array_max(seen)
    share = F.floor(8 * known / (F.lit(before) - F.array_min(seen)))
    return F.when(known > 0, F.struct(share.alias("share"), F.least(known, F.lit(3)).alias("months"), F.least(ago, F.lit(3)).alias("ago")))


def chance_of_activity(activity: DataFrame, month: int, name: str, learn_months: int = 6, weight: float = 2.0) -> DataFrame:
    """Adds column ``name``: the chance that an id is active in ``month``, learned
    only from what came before. It is null for ids without an earlier month.

    Each of the ``learn_months`` months before is an example: how many of the ids
    with a given habit were active then? Rare habits lean towards the share of all
    ids, as if ``weight`` ids more had that share. Without examples it is one half.
    """
    tried = activity.select("months", F.explode(F.sequence(F.lit(month - learn_months), F.lit(month - 1))).alias("tried"))
    habits = tried.select(_habit(F.col("months"), F.col("tried")).alias("habit"), F.array_contains("months", F.col("tried")).cast("int").alias("came"))
    habits = habits.where("habit is not null").groupBy("habit").agg(F.count(F.lit(1)).alias("n"), F.sum("came").alias("came"))
    habits = materialize(habits, "purchase-habits")  # at most 9 x 3 x 4 rows
    ids, came = habits.agg(F.sum("n"), F.sum("came")).first()
    share = came / ids if ids else 0.5
    learned = habits.select("habit", ((F.col("came") + weight * share) / (F.col("n") + weight)).alias("learned"))
    now = activity.withColumn("habit", _habit(F.col("months"), month)).join(F.broadcast(learned), "habit", "left")
    return now.withColumn(name, F.when(F.col("habit").isNotNull(), F.coalesce("learned", F.lit(share)))).drop("habit", "learned")


def predict_purchases(txns: DataFrame) -> PurchasePrediction:
    """The chance that each customer id is active in the last month of the table,
    from the months before it, and in the month after it, from all months. An id is
    active in a month with any transaction, refunds included."""
    activity = txns.groupBy("cust_id").agg(F.collect_set(_month("txn_ts")).alias("months"))
    activity = materialize(activity, "months-active")
    last = activity.agg(F.max(F.array_max("months"))).first()[0] or 0
    found = chance_of_activity(chance_of_activity(activity, last, "chance_last"), last + 1, "chance_next")
    found = materialize(found.select("cust_id", F.array_contains("months", last).alias("active_last"), "chance_last", F.coalesce("chance_next", F.lit(0.5)).alias("chance_next")), "purchase-chances")
    came = F.when(F.col("chance_last").isNotNull(), F.col("active_last").cast("double"))
    tested = found.agg(F.count("chance_last"), F.avg((F.col("chance_last") - came) ** 2), F.var_pop(came)).first()
    return PurchasePrediction(found, f"{last // 12:04d}-{last % 12 + 1:02d}", *tested)


def write_purchase_predictions(spark: SparkSession, txns_path: str, output_path: str) -> PurchasePrediction:
    """Writes ``predictions/`` and a one-row ``report/`` with the error on the last
    month under ``output_path``."""
    result = predict_purchases(spark.read.parquet(txns_path))
    result.chances.write.mode("errorifexists").parquet(f"{output_path}/predictions")
    report = spark.createDataFrame([(result.month, result.n_tested, result.error, result.error_of_share)], "month string, n_tested long, error double, error_of_share double")
    report.coalesce(1).write.mode("errorifexists").parquet(f"{output_path}/report")
    return result


# ---------------------------------------------------------------- queries over tables


def product_basket_rules_query(spark: SparkSession, root: str) -> DataFrame:
    return product_basket_rules(read_table(spark, root, "txns"))


def product_recommendations_query(spark: SparkSession, root: str) -> DataFrame:
    return product_recommendations(read_table(spark, root, "txns"))


def customer_purchase_prediction_query(spark: SparkSession, root: str) -> DataFrame:
    return predict_purchases(read_table(spark, root, "txns")).chances
