"""Predict person versus organisation for investment records without an investor type.

Records whose type code is known train a logistic regression on the investor
name (hashed word and character features) and on which keys the record
carries (a registration code, a person key).  The fitted pipeline then labels
the records whose type is missing.  Training and scoring are Spark ML stages,
so both run distributed over the whole register.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.sources.registry import field, is_person_type, split_investment_lines
from holdnet.sources.tables import read_table


def investor_features(good_lines: DataFrame) -> DataFrame:
    """Per good investment line: the name, key-presence flags, and the label if typed."""
    f = F.col("f")
    itype = field(f, 5)
    return good_lines.select(
        field(f, 1).alias("company_key"),
        F.coalesce(field(f, 4), F.lit("")).alias("investor_name"),
        F.when(field(f, 3) != "", field(f, 3)).alias("org_code"),
        (F.coalesce(field(f, 3), F.lit("")) != "").cast("double").alias("has_org_code"),
        (F.coalesce(field(f, 33), F.lit("")) != "").cast("double").alias("has_person_key"),
        F.when(itype != "", is_person_type(itype).cast("double")).alias("label"),
    )


def kind_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="investor_name", outputCol="words", pattern="[^\\p{L}\\p{N}]+", toLowercase=True)
    chars = RegexTokenizer(inputCol="investor_name", outputCol="chars", pattern="", toLowercase=True)
    bigrams = NGram(n=2, inputCol="chars", outputCol="char_bigrams")
    word_tf = HashingTF(inputCol="words", outputCol="word_tf", numFeatures=1 << 12)
    char_tf = HashingTF(inputCol="char_bigrams", outputCol="char_tf", numFeatures=1 << 12)
    assemble = VectorAssembler(inputCols=["word_tf", "char_tf", "has_org_code", "has_person_key"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01)
    return Pipeline(stages=[words, chars, bigrams, word_tf, char_tf, assemble, lr])


def fit_investor_kind(features: DataFrame) -> PipelineModel:
    return kind_pipeline().fit(features.where(F.col("label").isNotNull()))


def predict_investor_kind(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "company_key",
        "investor_name",
        "org_code",
        vector_to_array("probability")[1].alias("p_person"),
        (F.col("prediction") == 1.0).alias("predicted_person"),
    )


def held_out_accuracy(features: DataFrame, test_fraction: float = 0.25, seed: int = 7) -> float:
    """Accuracy on a random held-out share of the typed records."""
    typed = features.where(F.col("label").isNotNull())
    train, test = typed.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    scored = kind_pipeline().fit(train).transform(test)
    row = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else float("nan")


def investor_kind_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted kind of every investment record whose investor type is missing."""
    features = investor_features(split_investment_lines(read_table(spark, data_dir, "investment_dump")).good)
    model = fit_investor_kind(features)
    return predict_investor_kind(model, features.where(F.col("label").isNull()))
