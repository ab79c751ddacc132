"""Parsers for the raw registry dumps: U+0001-separated text lines, no header.

Fields are split as-is (no trimming; case matters).  Lines that cannot be used
go to a quarantine table with the first reason that applies, so data-quality
reports and the graph jobs apply the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdnet.functions.codes import PERSON_INVESTOR_TYPES
from holdnet.functions.ids import registry_id
from holdnet.sources.tables import Split

FIELD_SEP = "\u0001"

# Date layouts accepted for a company's establishment date (field 5).
DATE_LAYOUTS = (("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
                ("^[0-9]{8}$", "yyyyMMdd"),
                ("^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"))

DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def fields(value: Column) -> Column:
    """All fields of a line; trailing empty fields are kept."""
    return F.split(value, FIELD_SEP, -1)


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based), null when the line is shorter."""
    return F.get(arr, i)


def decimal_value(text: Column) -> Column:
    """A finite number written as decimal text, else null.  A cast alone would also take
    surrounding blanks, type suffixes such as ``0.5d`` and hexadecimal numbers."""
    x = text.try_cast("double")
    return F.when(text.rlike(DECIMAL) & (F.abs(x) != F.lit(float("inf"))), x)


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def parse_date(text: Column) -> Column:
    out = None
    for pattern, layout in DATE_LAYOUTS:
        parsed = F.to_date(F.try_to_timestamp(text, F.lit(layout)))
        branch = F.when(text.rlike(pattern), parsed)
        out = branch if out is None else F.coalesce(out, branch)
    return out


def _split(tagged: DataFrame) -> Split:
    return Split(
        tagged.where(F.col("reason").isNull()).drop("reason"),
        tagged.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"), "reason"),
    )


def tag_enterprise_lines(dump: DataFrame) -> DataFrame:
    """Each line with its fields as the array ``f`` and, if it is unusable, the ``reason``: fewer than 2 fields
    (``short``) or an empty company key (``no_company``)."""
    df = dump.select("value", fields(F.col("value")).alias("f"))
    n = F.size("f")
    reason = F.when(n < 2, F.lit("short")).when(field(F.col("f"), 1) == "", F.lit("no_company"))
    return df.withColumn("reason", reason)


def split_enterprise_lines(dump: DataFrame) -> Split:
    """Good enterprise lines as an ``f`` field array, and bad ones with a reason."""
    return _split(tag_enterprise_lines(dump))


def enterprises(good_lines: DataFrame) -> DataFrame:
    """Typed company rows from good enterprise lines."""
    f = F.col("f")
    return good_lines.select(
        field(f, 1).alias("company_key"),
        nullif_empty(field(f, 2)).alias("name"),
        nullif_empty(field(f, 3)).alias("reg_code"),
        nullif_empty(field(f, 4)).alias("legal_rep"),
        parse_date(field(f, 5)).alias("est_date"),
        nullif_empty(field(f, 6)).alias("status"),
        decimal_value(field(f, 8)).alias("capital"),
        nullif_empty(field(f, 9)).alias("currency"),
    )


def is_person_type(investor_type: Column) -> Column:
    return F.coalesce(investor_type.isin(*PERSON_INVESTOR_TYPES), F.lit(False))


def tag_investment_lines(dump: DataFrame) -> DataFrame:
    """Each line with its fields as the array ``f`` and, if it is unusable, the first ``reason``:
    ``short`` (under 6 fields), ``no_company`` (empty field 1), ``bad_share`` (field 2 not a
    finite decimal at least 0), ``no_person_key`` (a person without field 33)."""
    df = dump.select("value", fields(F.col("value")).alias("f"))
    f = F.col("f")
    share = decimal_value(field(f, 2))
    person = is_person_type(field(f, 5))
    reason = (
        F.when(F.size(f) < 6, F.lit("short"))
        .when(field(f, 1) == "", F.lit("no_company"))
        .when(share.isNull() | (share < 0), F.lit("bad_share"))
        .when(person & (F.coalesce(field(f, 33), F.lit("")) == ""), F.lit("no_person_key"))
    )
    return df.withColumn("reason", reason)


def split_investment_lines(dump: DataFrame) -> Split:
    """Good investment lines as an ``f`` field array, and bad ones with the first reason."""
    return _split(tag_investment_lines(dump))


def investments(good_lines: DataFrame, scheme: str = "hash", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed investor records from good investment lines, with investor key and ids.

    The investor key is field 33 for a person, else the MD5 hex of the name
    (field 4) followed by the registration code (field 3).  ``scheme`` picks the
    id scheme (``hash`` or ``legacy``), and ``keep`` names columns to keep as they are.
    """
    f = F.col("f")
    person = is_person_type(field(f, 5))
    org_key = F.concat(F.md5(F.coalesce(field(f, 4), F.lit(""))), F.coalesce(field(f, 3), F.lit("")))
    key = F.when(person, field(f, 33)).otherwise(org_key)
    return good_lines.select(
        *keep,
        field(f, 1).alias("company_key"),
        decimal_value(field(f, 2)).alias("weight"),
        nullif_empty(field(f, 3)).alias("org_code"),
        nullif_empty(field(f, 4)).alias("investor_name"),
        nullif_empty(field(f, 5)).alias("investor_type"),
        F.when(person, field(f, 33)).alias("person_key"),
        person.alias("is_person"),
        key.alias("investor_key"),
        F.when(person, registry_id("person", key, scheme))
        .otherwise(registry_id("org", key, scheme))
        .alias("investor_id"),
        registry_id("company", field(f, 1), scheme).alias("company_id"),
    )
