"""Customer purchases: spend per customer, category, month, place; orphans,
rankings, approximate statistics and a reproducible sample.

Customer ids are compared as exact text ('04000123' is not '4000123'). Rows of
txns that share a txn_id are replays (exact copies); the per-transaction
figures count each transaction once, while customer_spend counts every stored
row, as a ledger of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.formats import six_decimals, tab_line
from tallyframe.operators.aggregates import count_and_total_by
from tallyframe.operators.dedup import one_row_per_id
from tallyframe.operators.joins import broadcast_if_small, full_join_summary, greatest_value_per_key
from tallyframe.operators.ranking import top_k
from tallyframe.sources.sinks import write_lines
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import scan_delimited


def customer_names(custs: DataFrame) -> DataFrame:
    """One name per cust_id: the greatest non-null first_name (null if none)."""
    return greatest_value_per_key(custs.select("cust_id", F.col("first_name").alias("name")), "cust_id", "name")


def transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction with a non-null amount (replays removed; the
    filter runs before the shuffle that removes them)."""
    return one_row_per_id(txns.where(F.col("amount").isNotNull()), "txn_id")


def _spend(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("double")).alias("total"))


def customer_spend(custs: DataFrame, txns: DataFrame) -> DataFrame:
    """Transaction count and total for every cust_id in custs or txns.

    Transactions are summed per id before the full outer join, so the join
    sees one row per id on each side, whatever the skew of the raw table.
    """
    summary = count_and_total_by(txns, ["cust_id"], "amount")
    out = full_join_summary(customer_names(custs), summary, "cust_id", {"name": "", "n": 0, "total": 0.0})
    return out.select("cust_id", "name", "n", "total")


def customer_spend_by_category(txns: DataFrame) -> DataFrame:
    """Transactions and spend per cust_id and category."""
    return _spend(transactions(txns.select("txn_id", "cust_id", "category", "amount")), ["cust_id", "category"])


def customer_monthly_spend(txns: DataFrame) -> DataFrame:
    """Transactions and spend per cust_id and event-time month."""
    t = txns.select("txn_id", "cust_id", F.date_format("txn_ts", "yyyy-MM").alias("month"), "amount")
    return _spend(transactions(t), ["cust_id", "month"])


def top_customers_by_spend(custs: DataFrame, txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cust_ids with the highest total spend, with their names."""
    per_id = _spend(transactions(txns.select("txn_id", "cust_id", "amount")), ["cust_id"])
    best = top_k(per_id, [F.col("total").desc(), F.col("cust_id")], k)
    # Names are looked up for the k winners only: customers are filtered by a
    # broadcast of k ids before their names are aggregated.
    wanted = custs.join(F.broadcast(best.select("cust_id")), "cust_id", "left_semi")
    out = F.broadcast(best).join(customer_names(wanted), "cust_id", "left")
    return out.select("rank", "cust_id", F.coalesce("name", F.lit("")).alias("name"), "n", "total")


def spend_by_state_city(txns: DataFrame) -> DataFrame:
    """Transactions, spend and distinct customers per state and city."""
    t = transactions(txns.select("txn_id", "cust_id", "state", "city", "amount"))
    return t.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("amount").cast("double")).alias("total"),
        F.count_distinct("cust_id").alias("n_customers"),
    )


def orphan_transactions(custs: DataFrame, txns: DataFrame) -> DataFrame:
    """Transaction cust_ids with no customer record, with their activity."""
    known, _ = broadcast_if_small(custs.select("cust_id").distinct())
    orphans = txns.select("txn_id", "cust_id", "amount", "txn_ts").join(known, "cust_id", "left_anti")
    per_txn = one_row_per_id(orphans, "txn_id")
    return per_txn.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.coalesce(F.sum(F.col("amount").cast("double")), F.lit(0.0)).alias("total"),
        F.min("txn_ts").alias("first_ts"),
        F.max("txn_ts").alias("last_ts"),
    )


def customer_repeat_rate_by_month(txns: DataFrame) -> DataFrame:
    """Per event month: customers with a transaction, how many of them also
    bought in the previous calendar month, and that share. A customer's
    window holds one row per month it was active, so its size is bounded by
    the calendar."""
    active = transactions(txns.select("txn_id", "cust_id", "txn_ts", "amount")).select(
        "cust_id", F.trunc(F.to_date("txn_ts"), "month").alias("month")
    ).distinct()
    prev = F.lag("month").over(Window.partitionBy("cust_id").orderBy("month"))
    flagged = active.withColumn("_repeat", (prev == F.add_months("month", -1)).cast("int"))
    out = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_customers"), F.coalesce(F.sum("_repeat"), F.lit(0)).cast("bigint").alias("n_repeat")
    )
    return out.select(F.date_format("month", "yyyy-MM").alias("month"), "n_customers", "n_repeat",
                      (F.col("n_repeat") / F.col("n_customers")).alias("share"))


def spend_revisions(txns: DataFrame) -> DataFrame:
    """How the reported spend of each category and month grew as transactions
    arrived: per month of arrival, what was new, and all that was known by then."""
    t = transactions(txns.where(~F.isnan("amount")).select("txn_id", "category", "txn_ts", "loaded_at", "amount"))
    month = lambda at: F.substring(F.to_date(at).cast("string"), 1, 7)
    new = t.groupBy("category", month("txn_ts").alias("spend_month"), month("loaded_at").alias("known_month")).agg(
        F.count(F.lit(1)).alias("n_new"), F.sum(F.col("amount").cast("double")).alias("total_new"))
    all_months = Window.partitionBy("category", "spend_month")
    so_far = all_months.orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("n_new").over(so_far)
    return new.select("*", known.alias("n"), F.sum("total_new").over(so_far).alias("total"), (known / F.sum("n_new").over(all_months)).alias("share_known"))


def two_state_alerts(txns: DataFrame) -> DataFrame:
    """Transactions within an hour of an earlier one in another state under the same
    customer id, each with the last such one.

    An id's transactions are looked at in spans of six hours, each with the hour
    before it, so a busy id is spread over many tasks and few rows are sent twice.
    Where the state changes, the row before is the last one in another state, and it
    stays so until the next change. Replays are next to each other and change no
    state, so they are removed from the alerts, which are few, and not before.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    t = txns.select("txn_id", "cust_id", "txn_ts", "state", F.window("txn_ts", "7 hours", "6 hours")["start"].alias("start"))
    order = Window.partitionBy("cust_id", "start").orderBy("txn_ts", "txn_id", "state")
    # Column by column: a struct would be built, and sent, before the rows are dealt out.
    before = F.struct(*[F.lag(c).over(order).alias(c) for c in ("txn_id", "txn_ts", "state")])
    t = t.withColumn("changed", F.when(before["state"] != F.col("state"), before))
    t = t.withColumn("other", F.last("changed", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    near = t.where((F.col("txn_ts") >= F.col("start") + hour) & (F.col("other.txn_ts") >= F.col("txn_ts") - hour))
    # With the start of the span, equal rows are in one task already.
    near = one_row_per_id(near.drop("changed"), "txn_id")
    return near.select("txn_id", "cust_id", "txn_ts", "state", *[F.col(f"other.{c}").alias(f"other_{c}") for c in ("txn_id", "txn_ts", "state")])


def approx_distinct_customers_by_state_month(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per state and month, estimated with HyperLogLog++
    (relative standard deviation ``rsd``). Every row counts."""
    t = txns.select("state", F.date_format("txn_ts", "yyyy-MM").alias("month"), "cust_id")
    return t.groupBy("state", "month").agg(F.approx_count_distinct("cust_id", rsd).alias("approx_customers"))


def approx_amount_quantiles_by_category(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of transaction amount per category."""
    t = transactions(txns.select("txn_id", "category", "amount"))
    qs = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return t.groupBy("category").agg(F.count("amount").alias("n"), qs.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


# Default seed of the transaction sample, so that reruns give the same rows.
SAMPLE_SEED = 20110101


def txn_bernoulli_sample(txns: DataFrame, rate: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each distinct txn_id chosen independently with probability ``rate``.

    The choice is a hash of (txn_id, seed), so it does not depend on
    partitioning or row order, replays of an id are chosen together, and only
    chosen rows are deduplicated.
    """
    u = (F.xxhash64(F.col("txn_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return one_row_per_id(txns.where(u < rate), "txn_id")


def customer_spend_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend(read_table(spark, root, "custs"), read_table(spark, root, "txns"))


def customer_spend_by_category_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend_by_category(read_table(spark, root, "txns"))


def customer_monthly_spend_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_monthly_spend(read_table(spark, root, "txns"))


def top_customers_by_spend_query(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_spend(read_table(spark, root, "custs"), read_table(spark, root, "txns"))


def spend_by_state_city_query(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_state_city(read_table(spark, root, "txns"))


def orphan_transactions_query(spark: SparkSession, root: str) -> DataFrame:
    return orphan_transactions(read_table(spark, root, "custs"), read_table(spark, root, "txns"))


def customer_repeat_rate_by_month_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_repeat_rate_by_month(read_table(spark, root, "txns"))


def spend_revisions_query(spark: SparkSession, root: str) -> DataFrame:
    return spend_revisions(read_table(spark, root, "txns"))


def two_state_alerts_query(spark: SparkSession, root: str) -> DataFrame:
    return two_state_alerts(read_table(spark, root, "txns"))


def approx_distinct_customers_by_state_month_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_state_month(read_table(spark, root, "txns"))


def approx_amount_quantiles_by_category_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles_by_category(read_table(spark, root, "txns"))


def txn_bernoulli_sample_query(spark: SparkSession, root: str) -> DataFrame:
    return txn_bernoulli_sample(read_table(spark, root, "txns"))


def write_customer_spend(spark: SparkSession, custs_path: str, txns_path: str, output_path: str) -> None:
    """Lines ``name<TAB>n<TAB>total`` (six decimals), ordered by cust_id text;
    replaces any earlier output."""
    def read(path, dataset, need):
        if path.rstrip("/").endswith(".parquet"):
            return spark.read.parquet(path)
        return scan_delimited(spark, path, dataset, min_fields=need)

    df = customer_spend(read(custs_path, "custs", 2), read(txns_path, "txns", 4))
    write_lines(df, output_path, tab_line("name", "n", six_decimals("total")), [F.col("cust_id")], mode="overwrite")
