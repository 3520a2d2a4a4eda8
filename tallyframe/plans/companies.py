"""Companies behind the assignee codes of patents.

A company often files under several codes and spells its name in several ways.
Names are compared by a key without case, spacing and punctuation; codes that
share a key, directly or over other codes, are one company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.keys import integer_key
from tallyframe.operators.components import connected_components
from tallyframe.operators.filters import keep_integer_keys
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.plans.patents import distinct_patents
from tallyframe.session import materialize
from tallyframe.sources.tables import read_table

# White space and punctuation of any script; accents and symbols are part of a name.
NAME_MARKS = r"[\p{IsWhite_Space}\p{P}]+"


def name_key(company: Column | str) -> Column:
    """What is left of a name without case, white space and punctuation:
    'ACME, Inc.' and 'Acme inc' both give 'acmeinc'. It may be empty."""
    return F.regexp_replace(F.lower(company), NAME_MARKS, "")


def name_lines(assignees: DataFrame, updates: DataFrame) -> DataFrame:
    """``(assignee, company)`` of every line of both side files whose code is an integer."""
    cols = ["assignee", "company"]
    return keep_integer_keys(assignees.select(cols).unionByName(updates.select(cols)), "assignee")


def assignee_name_variants(assignees: DataFrame, updates: DataFrame) -> DataFrame:
    """Codes that spell one name in several ways: the spellings, how many lines
    have one of them, and how many other names the code has."""
    lines = name_lines(assignees, updates).where(F.col("company").isNotNull())
    spelled = lines.groupBy("assignee", "company").agg(F.count(F.lit(1)).alias("n"))
    names = spelled.groupBy("assignee", name_key("company").alias("name_key")).agg(
        F.sort_array(F.collect_list("company")).alias("names"), F.sum("n").alias("n_lines")
    )
    n_names = F.size("names").cast("long")
    others = F.sum(n_names).over(Window.partitionBy("assignee")) - n_names
    return names.withColumn("n_other", others).where(n_names >= 2)


def assignee_company_groups(assignees: DataFrame, updates: DataFrame) -> DataFrame:
    """The company of every integer assignee code, named by its least code, and
    how many codes it has.

    All codes with one name are linked to the least of them, so a name shared by
    many codes costs one link each; connected components then follow chains of
    any length. Empty name keys link nothing.
    """
    lines = name_lines(assignees, updates)
    names = lines.select("assignee", name_key("company").alias("name_key")).where("name_key != ''").distinct()
    names = materialize(names, "assignee-names")
    least = names.groupBy("name_key").agg(F.min("assignee").alias("least"))
    groups = connected_components(names.join(least, "name_key"), "least", "assignee")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n_codes"))
    merged = groups.join(sizes, "component").withColumnRenamed("node", "assignee")
    return lines.select("assignee").distinct().join(merged, "assignee", "left").select(
        "assignee", F.coalesce("component", "assignee").alias("company_id"), F.coalesce("n_codes", F.lit(1)).cast("long").alias("n_codes")
    )


def company_class_counts(patents: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct patents per company, grant decade and integer class code. A code
    outside ``groups`` is a company of its own."""
    cols = ["patent", "grant_date", integer_key("nclass").alias("nclass"), integer_key("assignee").alias("assignee")]
    usable = distinct_patents(patents.select(cols).where("nclass is not null and assignee is not null"))
    companies, _ = broadcast_if_small(groups.where("n_codes > 1").select("assignee", "company_id"))
    decade = (F.floor(F.year("grant_date") / 10) * 10).cast("int")
    return usable.join(companies, "assignee", "left").groupBy(
        F.coalesce("company_id", "assignee").alias("company_id"), decade.alias("decade"), "nclass"
    ).agg(F.count(F.lit(1)).alias("n"))


def class_company_concentration(patents: DataFrame, groups: DataFrame) -> DataFrame:
    """How few companies hold the patents of a class and decade: the sum of their
    squared shares (1 for a single company), and the largest with its share."""
    largest = F.max(F.struct("n", (-F.col("company_id").cast("long")).alias("id")))
    found = company_class_counts(patents, groups).groupBy("nclass", "decade").agg(
        F.sum("n").alias("n_patents"), F.count(F.lit(1)).alias("n_companies"), F.sum(F.col("n") * F.col("n")).alias("squares"), largest.alias("top")
    )
    return found.select(
        "nclass", "decade", "n_patents", "n_companies",
        (F.col("squares") / (F.col("n_patents") * F.col("n_patents"))).alias("concentration"),
        (-F.col("top.id")).cast("int").alias("top_company"),
        (F.col("top.n") / F.col("n_patents")).alias("top_share"),
    )


def company_technology_pool(patents: DataFrame, groups: DataFrame) -> DataFrame:
    """The research near each company's field in a decade: all companies' patents,
    each weighted by the cosine of both companies' patents per class.

    A sum of cosines over all companies is one product with the sum of their
    scaled profiles, so no pair of companies is ever formed: the profiles are
    added up per class first, and each company is then compared with that sum.
    """
    own = Window.partitionBy("company_id", "decade")
    size = F.sqrt(F.sum(F.col("n").cast("double") * F.col("n")).over(own))
    profiles = company_class_counts(patents, groups).select("*", F.sum("n").over(own).alias("all"), (F.col("n") / size).alias("part"))
    profiles = materialize(profiles, "company-profiles")
    field = profiles.groupBy("decade", "nclass").agg(F.sum(F.col("all") * F.col("part")).alias("field"))
    field, _ = broadcast_if_small(field)
    return profiles.join(field, ["decade", "nclass"]).groupBy("company_id", "decade").agg(
        F.sum("n").alias("n_patents"), F.count(F.lit(1)).alias("n_classes"), F.sum(F.col("part") * F.col("field")).alias("pool")
    )


# ---------------------------------------------------------------- queries over tables


def _side_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "assignees"), read_table(spark, root, "assignee_updates")


def assignee_name_variants_query(spark: SparkSession, root: str) -> DataFrame:
    return assignee_name_variants(*_side_files(spark, root))


def assignee_company_groups_query(spark: SparkSession, root: str) -> DataFrame:
    return assignee_company_groups(*_side_files(spark, root))


def class_company_concentration_query(spark: SparkSession, root: str) -> DataFrame:
    return class_company_concentration(read_table(spark, root, "patents"), assignee_company_groups_query(spark, root))


def company_technology_pool_query(spark: SparkSession, root: str) -> DataFrame:
    return company_technology_pool(read_table(spark, root, "patents"), assignee_company_groups_query(spark, root))
