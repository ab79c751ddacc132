"""The corpus pipeline: from raw documents to a mix that is ready for training.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before kept, and
returns the documents it keeps.  ``run`` writes every stage's result to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.llm.leakage import find_leaks
from holdnet.llm.mixing import mix_sources
from holdnet.llm.near_text import near_duplicates
from holdnet.llm.quality import fit_quality, score_quality
from holdnet.llm.secrets import redact_secrets
from holdnet.llm.storage import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each id.

    Rows without an id can't be compared, so they all stay.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return known.select(*docs.columns).union(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' texts with the number of words that the training mix takes of each.

    Rows without an id count in the mix, but their text can't be told from others and is null.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "source", "text")
    return mix_sources(docs)[0].join(texts, "doc_id", "left")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
