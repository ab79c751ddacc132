"""License scan: an exact set-similarity join of text blocks with license notices.

A notice is compared with blocks about as long as itself, so words that are strewn over a page make
no notice.  Blocks and notices are sets of words, and a block holds a notice when it has at least
90% of the notice's words.  To find all such pairs without comparing each block with each notice,
words are ordered by how many documents have them, rarest first (Chaudhuri et al., 2006; Xiao et al.,
"PPJoin", 2008):

* prefix: a block that holds a notice has one of the notice's few rarest words; others aren't built
* length: it has at least as many notice words as are needed
* position: enough words are left after the first shared one

The remaining pairs are checked on full sets.  All steps are DataFrame expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.llm.notices import NOTICES
from holdnet.llm.storage import read_table

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT = 1 << 32  # more words than a text can have

# Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def spaced_words(text: Column) -> Column:
    """The words of ``text``, A-Z in lower case, with one space between them; null is empty.

    Two characters outside ASCII have an ASCII letter as their lower case; they are swapped for
    others first, so they stay what they are: not ASCII.
    """
    text = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("İ"), F.lit("ı")), F.lit("K"), F.lit("ĸ"))
    return F.trim(F.regexp_replace(F.lower(text), _BETWEEN_WORDS, " "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, phrase: str) -> Column:
    """``(n, first, last)``: how often the words of ``phrase`` stand together, and the smallest and
    largest word number where they start.  Null where they don't."""
    padded = F.concat(F.lit("x "), words, F.lit(" "))
    parts = F.split(padded, f"(?= {phrase} )", -1)
    places = F.struct(
        (F.size(parts) - 1).cast("long").alias("n"),
        _spaces(parts[0]).alias("first"),
        (_spaces(padded) - _spaces(F.element_at(parts, -1))).alias("last"),
    )
    return F.when(F.contains(padded, F.lit(f" {phrase} ")), places)


def _rows(spark: SparkSession, items: list[Column]) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*items)).alias("r")).select("r.*")


def _list(items: list) -> Column:
    return F.array(*[F.lit(x) for x in items])


def find_notices(docs: DataFrame, containment: float = 0.9) -> DataFrame:
    """``(doc_id, label, containment)``: the notices that some block of a document holds.

    The blocks for a notice are up to a quarter longer than it, and start an eighth of its length
    apart, for short notices at every word.  They run across line breaks, as notices are often
    wrapped.  ``docs`` has ``doc_id, text``.  A document may hold several notices; one without text
    holds none, and rows repeated under one id count as one document.
    """
    notices = [(re.sub(_BETWEEN_WORDS, " ", text.lower()).split(), label) for text, label in NOTICES.items()]
    vocabulary = sorted({w for notice, _ in notices for w in notice})
    texts = docs.select("doc_id", F.split(spaced_words(F.col("text")), " ").alias("words"))
    held = texts.select(F.explode(F.array_intersect("words", _list(vocabulary))).alias("word"))
    counts = dict(held.groupBy("word").count().collect())
    ordered = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))

    known, lengths, probes = [], [], {}
    for number, (notice, label) in enumerate(notices):
        distinct = sorted(set(notice), key=ordered.index)
        need = math.ceil(containment * len(distinct) - 1e-9)
        prefix = distinct[: len(distinct) - need + 1]
        fields = {"notice": F.lit(number), "label": F.lit(label), "all": _list(distinct), "prefix": _list(prefix), "need": F.lit(need)}
        known.append(F.struct(*[v.alias(k) for k, v in fields.items()]))
        step = max(1, len(notice) // 8)
        lengths.append(len(notice) + len(notice) // 8 + step - 1)
        for word in prefix:
            probes.setdefault(word, []).append({"notice": number, "step": step, "length": lengths[-1]})

    rare, order = _list(list(probes)), _list(ordered)
    asked = F.array(*[F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in p.items()]) for p in found]) for found in probes.values()])

    def blocks_around(place: Column) -> Column:
        """The blocks that a rare word stands in, each as notice number and first word in one number."""

        def of_notice(probe: Column) -> Column:
            first = F.floor(F.greatest(F.lit(0), place["at"] - probe["length"] + probe["step"]) / probe["step"])
            last = F.floor(place["at"] / probe["step"])
            return F.transform(F.sequence(first, last), lambda k: probe["notice"] * F.lit(_TEXT) + k * probe["step"])

        return F.flatten(F.transform(F.element_at(asked, place["rare"]), of_notice))

    def build(block: Column) -> Column:
        number, start = F.floor(block / _TEXT).cast("int"), (block % _TEXT + 1).cast("int")
        words = F.slice("words", start, F.element_at(_list(lengths), number + 1))
        return F.struct(number.alias("notice"), F.array_intersect(order, words).alias("held"))

    places = F.filter(
        F.transform("words", lambda w, at: F.struct(at.alias("at"), F.array_position(rare, w).cast("int").alias("rare"))),
        lambda place: place["rare"] > 0,
    )
    blocks = texts.where(F.arrays_overlap("words", rare)).select(
        "doc_id", F.explode(F.transform(F.array_distinct(F.flatten(F.transform(places, blocks_around))), build)).alias("block")
    )
    before = F.array_position("held", F.element_at(F.array_intersect("held", "prefix"), 1)) - 1
    pairs = (
        blocks.select("doc_id", "block.*")
        .where(F.size("held") > 0)
        .join(F.broadcast(_rows(docs.sparkSession, known)), "notice")
        .where(F.size("held") - before >= F.col("need"))
        .withColumn("shared", F.size(F.array_intersect("held", "all")))
        .where(F.col("shared") >= F.col("need"))
    )
    return pairs.groupBy("doc_id", "label").agg(F.max(F.col("shared") / F.size("all")).alias("containment"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` its word count, license phrases and labels.

    ``n_base`` counts all places of the phrases, ``first_word`` and ``last_word`` are the smallest
    and largest word number where one starts (null if there is none), ``base_labels`` their labels.
    ``labels`` also has those of the notices found.  ``score`` is 1 where a phrase stands, else the
    best containment of a notice, else 0.  Null and empty texts have no words and no labels.
    """
    docs = docs.select("doc_id", "text")
    words = spaced_words(F.col("text"))
    counted = docs.select(
        "doc_id",
        F.when(words == "", F.lit(0)).otherwise(_spaces(words) + 1).cast("long").alias("n_words"),
        *[phrase_places(words, phrase).alias(f"p{k}") for k, phrase in enumerate(PHRASES)],
    )
    places = [F.col(f"p{k}") for k in range(len(PHRASES))]
    labels = F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(x)) for p, x in zip(places, PHRASES.values())]))
    notices = find_notices(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment")
    ).withColumnRenamed("doc_id", "found_id")
    joined = counted.join(notices, counted["doc_id"].eqNullSafe(notices["found_id"]), "left")
    found = F.array_distinct(labels)
    return joined.select(
        "doc_id",
        "n_words",
        sum((F.coalesce(p["n"], F.lit(0)) for p in places), F.lit(0)).cast("long").alias("n_base"),
        F.least(*[p["first"] for p in places]).alias("first_word"),
        F.greatest(*[p["last"] for p in places]).alias("last_word"),
        F.array_join(F.array_sort(found), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(found, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(found) > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def licenses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
