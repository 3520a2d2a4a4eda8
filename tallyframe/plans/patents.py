"""Patents: counts per year, class and assignee, lookups of class titles and
assignee names, and key-quality logs.

Class and assignee codes are matched as strict integers ('007' and '+7' equal
7; ' 7', 'n/a' and design codes such as 'D07' do not match). Patent rows that
share a patent number are exact copies; the "distinct patents" counts count
each number once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.formats import tab_line
from tallyframe.functions.keys import integer_key
from tallyframe.operators.aggregates import count_by
from tallyframe.operators.dedup import exact_dedup_with_copies, one_row_per_id
from tallyframe.operators.filters import drop_header_containing, keep_integer_keys
from tallyframe.operators.joins import (
    broadcast_if_small,
    left_join_default,
    lookup_join_inner,
)
from tallyframe.operators.ranking import top_k, top_k_per_group
from tallyframe.sources.sinks import write_lines, write_table
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import scan_delimited, scan_lookup

# Header rows of raw patent files hold this text in the grant-year field.
YEAR_HEADER = "GYEAR"


def _grant_year():
    return F.year("grant_date")


def distinct_patents(patents: DataFrame) -> DataFrame:
    """One row per patent number (repeated rows are exact copies)."""
    return one_row_per_id(patents, "patent")


# ---------------------------------------------------------------- lookups


def class_lookup(classes: DataFrame) -> DataFrame:
    """One title per integer class code: the row with the greatest line_no wins,
    its title kept even when null. n_lines counts the rows sharing the code."""
    keyed = keep_integer_keys(classes, "nclass")
    win = F.max(F.struct(F.col("line_no").alias("_o"), F.col("title").alias("title")))
    return keyed.groupBy("nclass").agg(win.alias("_w"), F.count(F.lit(1)).alias("n_lines")).select(
        "nclass", F.col("_w.title").alias("title"), F.col("_w._o").alias("line_no"), "n_lines"
    )


def assignee_lookup(assignees: DataFrame) -> DataFrame:
    """One company per integer assignee code: the greatest non-null name in
    binary order (null when all are null). n_lines counts the rows sharing it."""
    keyed = keep_integer_keys(assignees, "assignee")
    return keyed.groupBy("assignee").agg(F.max("company").alias("company"), F.count(F.lit(1)).alias("n_lines"))


def class_lookup_last_wins(classes: DataFrame) -> DataFrame:
    return class_lookup(classes)


def assignee_lookup_dedup(assignees: DataFrame) -> DataFrame:
    return assignee_lookup(assignees)


# ---------------------------------------------------------------- joins


def patent_class_titles(patents: DataFrame, classes: DataFrame) -> DataFrame:
    """The class title of each patent row. Rows with a non-integer or unknown
    class are dropped; repeated rows stay repeated. An empty lookup fails."""
    lookup = class_lookup(classes).select(F.col("nclass").alias("_k"), "title")
    keyed = patents.select("patent", integer_key("nclass").alias("_k")).where(F.col("_k").isNotNull())
    return lookup_join_inner(keyed, lookup, "_k", required="class lookup").select("patent", "title")


def patent_assignee_names(patents: DataFrame, assignees: DataFrame) -> DataFrame:
    """The company of each patent row whose assignee code is an integer;
    '' when the code is unknown or has only null names."""
    lookup = assignee_lookup(assignees).select(F.col("assignee").alias("_k"), "company")
    keyed = patents.select("patent", integer_key("assignee").alias("_k")).where(F.col("_k").isNotNull())
    return left_join_default(keyed, lookup, "_k", {"company": ""}).select("patent", "company")


def matched_classes(patents: DataFrame, classes: DataFrame) -> DataFrame:
    """Patent rows with their integer class code and title, unknown classes dropped."""
    lookup = class_lookup(classes).select("nclass", "title")
    keyed = patents.withColumn("nclass", integer_key("nclass")).where(F.col("nclass").isNotNull())
    return lookup_join_inner(keyed, lookup, "nclass")


def patent_enriched_listing(patents: DataFrame, classes: DataFrame, assignees: DataFrame) -> DataFrame:
    """Every distinct patent with its integer codes, class title and company
    (null where a code is not an integer or is unknown)."""
    base = distinct_patents(patents.select("patent", "grant_year", "country", "nclass", "assignee")).select(
        "patent", "grant_year", "country", "nclass", integer_key("nclass").alias("nclass_key"),
        "assignee", integer_key("assignee").alias("assignee_key"),
    )
    titles, _ = broadcast_if_small(class_lookup(classes).select(F.col("nclass").alias("nclass_key"), "title"))
    names, _ = broadcast_if_small(assignee_lookup(assignees).select(F.col("assignee").alias("assignee_key"), "company"))
    out = base.join(titles, "nclass_key", "left").join(names, "assignee_key", "left")
    return out.select("patent", "grant_year", "country", "nclass", "nclass_key", "title", "assignee", "assignee_key", "company")


# ---------------------------------------------------------------- counts


def patents_per_year(patents: DataFrame) -> DataFrame:
    """Patent rows per grant year as stored text ('' and null are groups);
    header rows (grant year containing 'GYEAR') are dropped."""
    return count_by(drop_header_containing(patents, "grant_year", YEAR_HEADER), ["grant_year"], "n")


def patents_per_state_year(patents: DataFrame) -> DataFrame:
    """Distinct US patents per inventor state and grant year."""
    us = patents.where(F.col("country") == "US")
    return us.groupBy("postate", _grant_year().alias("year")).agg(F.count_distinct("patent").alias("n_patents"))


def claims_citations_by_category(patents: DataFrame) -> DataFrame:
    """Distinct patents and mean claims, citations made and received per category."""
    p = distinct_patents(patents.select("patent", "cat", "claims", "cmade", "creceive"))
    return p.groupBy("cat").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.avg("claims").alias("avg_claims"),
        F.avg("cmade").alias("avg_cmade"),
        F.avg("creceive").alias("avg_creceive"),
    )


def unassigned_share_by_year(patents: DataFrame) -> DataFrame:
    """Share of distinct patents per grant year with no assignee (asscode 1)."""
    p = distinct_patents(patents.select("patent", "grant_date", "asscode"))
    agg = p.groupBy(_grant_year().alias("year")).agg(
        F.count(F.lit(1)).alias("n_patents"), F.count(F.when(F.col("asscode") == 1, 1)).alias("n_unassigned")
    )
    return agg.withColumn("share", F.col("n_unassigned") / F.col("n_patents"))


def assignee_class_profile(patents: DataFrame) -> DataFrame:
    """Distinct patents per integer assignee code and integer class code."""
    p = patents.select("patent", integer_key("assignee").alias("assignee"), integer_key("nclass").alias("nclass"))
    p = p.where(F.col("assignee").isNotNull() & F.col("nclass").isNotNull())
    return p.groupBy("assignee", "nclass").agg(F.count_distinct("patent").alias("n_patents"))


def grant_lag_by_year(patents: DataFrame) -> DataFrame:
    """Mean and largest years from application to grant per grant year."""
    p = distinct_patents(patents.select("patent", "grant_date", "app_year"))
    lag = _grant_year() - F.col("app_year")
    return p.groupBy(_grant_year().alias("year")).agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.count("app_year").alias("n_with_app"),
        F.avg(lag).alias("avg_lag"),
        F.max(lag).cast("int").alias("max_lag"),
    )


def country_share_by_year(patents: DataFrame) -> DataFrame:
    """Distinct patents per grant year and country, with the country's share of the year."""
    agg = patents.groupBy(_grant_year().alias("year"), "country").agg(F.count_distinct("patent").alias("n_patents"))
    year_total = F.sum("n_patents").over(Window.partitionBy("year"))
    return agg.withColumn("share", F.col("n_patents") / year_total)


def patents_per_year_and_category(patents: DataFrame) -> DataFrame:
    """Distinct patents per grant year and category, with the share of the year."""
    agg = patents.groupBy(_grant_year().alias("year"), "cat").agg(F.count_distinct("patent").alias("n_patents"))
    year_total = F.sum("n_patents").over(Window.partitionBy("year"))
    return agg.withColumn("share", F.col("n_patents") / year_total)


def patents_per_assignee_year(patents: DataFrame) -> DataFrame:
    """Distinct patents per integer assignee code and grant year."""
    p = patents.select("patent", "grant_date", integer_key("assignee").alias("assignee")).where(F.col("assignee").isNotNull())
    return p.groupBy("assignee", _grant_year().alias("year")).agg(F.count_distinct("patent").alias("n_patents"))


def patents_per_class_title(patents: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct patents per matched integer class code, with its title."""
    m = matched_classes(patents.select("patent", "nclass"), classes)
    return m.groupBy("nclass", "title").agg(F.count_distinct("patent").alias("n_patents"))


def top_classes_per_decade(patents: DataFrame, classes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` matched classes with the most distinct patents per grant decade."""
    m = matched_classes(patents.select("patent", "grant_date", "nclass"), classes)
    m = m.withColumn("decade", (F.floor(_grant_year() / 10) * 10).cast("int"))
    agg = m.groupBy("decade", "nclass", "title").agg(F.count_distinct("patent").alias("n_patents"))
    ranked = top_k_per_group(agg, ["decade"], [F.col("n_patents").desc(), F.col("nclass")], k)
    return ranked.select("decade", "rank", "nclass", "title", "n_patents")


def top_assignees_by_patents(patents: DataFrame, assignees: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` integer assignee codes with the most distinct patents, with names."""
    p = patents.select("patent", integer_key("assignee").alias("assignee")).where(F.col("assignee").isNotNull())
    counts = p.groupBy("assignee").agg(F.count_distinct("patent").alias("n_patents"))
    best = top_k(counts, [F.col("n_patents").desc(), F.col("assignee")], k)
    # Names are looked up for the k winners only.
    keyed = assignees.withColumn("_k", integer_key("assignee"))
    wanted = keyed.join(F.broadcast(best.select(F.col("assignee").alias("_k"))), "_k", "left_semi").drop("_k")
    names = assignee_lookup(wanted).select("assignee", "company")
    out = F.broadcast(best).join(names, "assignee", "left")
    return out.select("rank", "assignee", F.coalesce("company", F.lit("")).alias("company"), "n_patents")


def patent_citation_intensity_by_class(patents: DataFrame, classes: DataFrame) -> DataFrame:
    """Per matched integer class code and grant decade: distinct patents and
    their mean citations received and made (nulls skipped), with the title."""
    cols = ["patent", "grant_date", "nclass", "creceive", "cmade"]
    m = matched_classes(distinct_patents(patents.select(*cols)), classes)
    m = m.withColumn("decade", (F.floor(_grant_year() / 10) * 10).cast("int"))
    return m.groupBy("nclass", "title", "decade").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.avg("creceive").alias("avg_creceive"),
        F.avg("cmade").alias("avg_cmade"),
    ).select("nclass", "decade", "title", "n_patents", "avg_creceive", "avg_cmade")


def patent_exact_dedup(patents: DataFrame) -> DataFrame:
    """The patent table with exact repeated rows removed, and their copy count."""
    return exact_dedup_with_copies(patents)


def patent_key_rejects(patents: DataFrame) -> DataFrame:
    """One row per patent row and code field (assignee, nclass) whose value is
    not a strict integer key; replaces per-row error prints with a table."""
    pairs = F.array(
        F.struct(F.lit("assignee").alias("field"), F.col("assignee").alias("raw_value")),
        F.struct(F.lit("nclass").alias("field"), F.col("nclass").alias("raw_value")),
    )
    exploded = patents.select("patent", F.explode(pairs).alias("_p")).select("patent", "_p.field", "_p.raw_value")
    return exploded.where(integer_key("raw_value").isNull())


# ---------------------------------------------------------------- queries over tables


def _p(spark, root):
    return read_table(spark, root, "patents")


def patents_per_year_query(spark: SparkSession, root: str) -> DataFrame:
    return patents_per_year(_p(spark, root))


def patent_class_titles_query(spark: SparkSession, root: str) -> DataFrame:
    return patent_class_titles(_p(spark, root), read_table(spark, root, "patent_classes"))


def patent_assignee_names_query(spark: SparkSession, root: str) -> DataFrame:
    return patent_assignee_names(_p(spark, root), read_table(spark, root, "assignees"))


def class_lookup_last_wins_query(spark: SparkSession, root: str) -> DataFrame:
    return class_lookup_last_wins(read_table(spark, root, "patent_classes"))


def assignee_lookup_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    return assignee_lookup_dedup(read_table(spark, root, "assignees"))


def patent_key_rejects_query(spark: SparkSession, root: str) -> DataFrame:
    return patent_key_rejects(_p(spark, root))


def patents_per_class_title_query(spark: SparkSession, root: str) -> DataFrame:
    return patents_per_class_title(_p(spark, root), read_table(spark, root, "patent_classes"))


def top_assignees_by_patents_query(spark: SparkSession, root: str) -> DataFrame:
    return top_assignees_by_patents(_p(spark, root), read_table(spark, root, "assignees"))


def patents_per_assignee_year_query(spark: SparkSession, root: str) -> DataFrame:
    return patents_per_assignee_year(_p(spark, root))


def patents_per_year_and_category_query(spark: SparkSession, root: str) -> DataFrame:
    return patents_per_year_and_category(_p(spark, root))


def patents_per_state_year_query(spark: SparkSession, root: str) -> DataFrame:
    return patents_per_state_year(_p(spark, root))


def claims_citations_by_category_query(spark: SparkSession, root: str) -> DataFrame:
    return claims_citations_by_category(_p(spark, root))


def unassigned_share_by_year_query(spark: SparkSession, root: str) -> DataFrame:
    return unassigned_share_by_year(_p(spark, root))


def assignee_class_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return assignee_class_profile(_p(spark, root))


def grant_lag_by_year_query(spark: SparkSession, root: str) -> DataFrame:
    return grant_lag_by_year(_p(spark, root))


def country_share_by_year_query(spark: SparkSession, root: str) -> DataFrame:
    return country_share_by_year(_p(spark, root))


def patent_exact_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    return patent_exact_dedup(_p(spark, root))


def top_classes_per_decade_query(spark: SparkSession, root: str) -> DataFrame:
    return top_classes_per_decade(_p(spark, root), read_table(spark, root, "patent_classes"))


def patent_citation_intensity_by_class_query(spark: SparkSession, root: str) -> DataFrame:
    return patent_citation_intensity_by_class(_p(spark, root), read_table(spark, root, "patent_classes"))


def patent_enriched_listing_query(spark: SparkSession, root: str) -> DataFrame:
    return patent_enriched_listing(_p(spark, root), read_table(spark, root, "patent_classes"), read_table(spark, root, "assignees"))


# ---------------------------------------------------------------- jobs writing text or tables


def _read(spark: SparkSession, path: str, dataset: str, min_fields: int, with_position: bool = False) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return scan_delimited(spark, path, dataset, min_fields=min_fields, with_position=with_position)


def read_classes(spark: SparkSession, path: str) -> DataFrame:
    """Class side file: a Parquet table, or raw tab-separated lines whose
    position in the file is the line order. A line whose key is not an integer
    is skipped before its width is checked."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return scan_lookup(spark, path, "patent_classes", integer_key=True)


def write_patents_per_year(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Lines ``year<TAB>n`` ordered by year text; fails if the output exists."""
    df = patents_per_year(_read(spark, input_path, "patents", 2))
    write_lines(df, output_path, tab_line("grant_year", "n"), [F.col("grant_year")])


def write_patent_class_titles(spark: SparkSession, patents_path: str, classes_path: str, output_path: str) -> None:
    """Lines ``patent<TAB>title``; fails when the class lookup is empty."""
    df = patent_class_titles(_read(spark, patents_path, "patents", 10), read_classes(spark, classes_path))
    write_lines(df, output_path, tab_line("patent", "title"))


def write_patent_assignee_names(spark: SparkSession, patents_path: str, assignees_path: str, output_path: str) -> None:
    """Lines ``patent<TAB>company``."""
    df = patent_assignee_names(_read(spark, patents_path, "patents", 7), _read(spark, assignees_path, "assignees", 2))
    write_lines(df, output_path, tab_line("patent", "company"))


def write_patent_exact_dedup(spark: SparkSession, root: str, output_path: str) -> None:
    """The deduplicated patent table, as Parquet."""
    write_table(patent_exact_dedup(_p(spark, root)), output_path)


def write_patent_enriched_listing(spark: SparkSession, root: str, output_path: str) -> None:
    """The enriched patent listing, as Parquet."""
    write_table(patent_enriched_listing_query(spark, root), output_path)
