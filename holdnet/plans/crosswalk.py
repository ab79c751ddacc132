"""Crosswalk from organisation investors to registered companies, for registers without codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.operators.similar_names import closest_names, plain_name
from holdnet.sources.registry import enterprises, investments, split_enterprise_lines, split_investment_lines
from holdnet.sources.storage import stored
from holdnet.sources.tables import read_table


def match_investors_by_name(companies: DataFrame, investors: DataFrame) -> DataFrame:
    """The registered company that each organisation investor most likely is, by similar names.

    ``companies`` has ``company_key, name`` and ``investors`` has ``investor_name, is_person``, one row
    per record.  Names are compared in lower case with single blanks.  One row per investor name:
    its records, the distance to the closest matching company name, how many companies have a name
    at that distance, and the company if it is the only one.
    """
    named = stored(companies.select(plain_name(F.col("name")).alias("match"), "company_key").where("match is not null").distinct(), "company-names")
    organisations = investors.where(~F.col("is_person")).select(plain_name(F.col("investor_name")).alias("name")).where("name is not null")
    lines = stored(organisations.groupBy("name").agg(F.count(F.lit(1)).alias("n_lines")), "investor-names")
    closest = closest_names(lines.select("name"), named.select(F.col("match").alias("name")))
    found = closest.join(named, "match").groupBy("name").agg(
        F.min("distance").alias("distance"), F.count_distinct("company_key").alias("n"), F.min("company_key").alias("key")
    )
    return lines.join(found, "name", "left").select(
        F.col("name").alias("investor_name"),
        "n_lines",
        F.col("distance").cast("int").alias("distance"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_companies"),
        F.when(F.col("n") == 1, F.col("key")).alias("company_key"),
    )


def match_investors_by_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    companies = enterprises(split_enterprise_lines(read_table(spark, data_dir, "enterprise_dump")).good)
    investors = investments(split_investment_lines(read_table(spark, data_dir, "investment_dump")).good)
    return match_investors_by_name(companies, investors)
