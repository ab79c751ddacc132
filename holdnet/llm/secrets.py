"""Secret scan with a trigram index.

Each rule is a regular expression.  From it follows which trigrams a matching text must hold: an
AND of clauses, each an OR of trigram sets (Cox, "Regular Expression Matching with a Trigram
Index", 2012).  The index lists the documents of every trigram that some rule asks for.
Intersecting those postings leaves few candidates, and only their texts are matched.  A rule
without mandatory trigrams is matched against every text.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdnet.llm.storage import read_table, stored

Clause = frozenset[frozenset[str]]
_MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
)
# Formats that the issuers of the keys publish.
ISSUER_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[k : k + 3] for k in range(len(text) - 2))


def _clause(strings: set[str]) -> Clause | None:
    """Trigrams of any one of ``strings``; None if a string is too short to have one."""
    sets = {_trigrams(s) for s in strings}
    if frozenset() in sets:
        return None
    return frozenset(s for s in sets if not any(other < s for other in sets))


def _strings(part) -> set[str] | None:
    """All lower-case texts that one parsed item can match, if they are few."""
    kind, value = str(part[0]), part[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _sequence(value[2])
        return None if inner is None else inner | {""}
    if kind in ("ASSERT", "ASSERT_NOT", "AT"):
        return {""}
    return None


def _sequence(parts) -> set[str] | None:
    out = {""}
    for part in parts:
        more = _strings(part)
        if more is None or len(out) * len(more) > _MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that a lower-cased text must all satisfy to match; empty if nothing is mandatory."""
    clauses, run = [], {""}
    for part in [*re._parser.parse(pattern), None]:
        more = None if part is None else _strings(part)
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        clauses.append(_clause(run))
        run = more or {""}
    return [c for c in clauses if c is not None]


def postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: ``(trigram, doc_id)`` for each of ``trigrams`` that a text holds."""
    asked = F.array(*[F.lit(t) for t in sorted(trigrams)])
    text = F.lower("text")
    return docs.select("doc_id", F.explode(F.filter(asked, lambda t: F.contains(text, t))).alias("trigram"))


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(doc_id, kinds)``: the rules whose trigram query a document's postings satisfy."""

    def holds(clause: Clause) -> Column:
        found = F.lit(False)
        for trigrams in sorted(map(sorted, clause)):
            found |= F.size(F.array_except(F.array(*[F.lit(t) for t in trigrams]), "held")) == 0
        return found

    def satisfied(rule: Rule) -> Column:
        every = F.lit(True)
        for clause in trigram_query(rule.pattern):
            every &= holds(clause)
        return F.when(every, F.lit(rule.kind))

    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[satisfied(rule) for rule in rules]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(doc_id, kind, start, end)`` of all matches, for the rules that ``kinds`` names.

    Positions are sums over what stands between the matches and the matches themselves.
    """

    def items(rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        parts = F.arrays_zip(
            F.regexp_extract_all("text", pattern, F.lit(0)),
            F.regexp_extract_all("text", pattern, F.lit(rule.group)),
            F.split("text", rule.pattern, -1),
        )
        row = F.transform(
            parts,
            lambda x, k: F.struct(
                F.lit(rule.kind).alias("kind"),
                k.alias("k"),
                F.length(x["2"]).alias("gap"),
                F.length(x["0"]).alias("size"),
                (F.length(x["1"]) >= rule.least).alias("valid"),
            ),
        )
        return F.when(F.array_contains("kinds", rule.kind), F.filter(row, lambda x: x["size"].isNotNull()))

    found = F.flatten(F.array_compact(F.array(*[items(rule) for rule in rules])))
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.explode(found).alias("m")).select(
        "doc_id", "version", "m.*"
    )
    so_far = Window.partitionBy("doc_id", "version", "kind").orderBy("k")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return (
        rows.distinct()
        .withColumn("end", end)
        .where("valid")
        .select("doc_id", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """``(doc_id, kind, start, end)`` of every secret in ``docs(doc_id, text)``.

    Positions count code points, the end is exclusive, and matches of one rule don't overlap.
    Null and empty texts have none.  Rows repeated under one id give their spans once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    scanned = [rule for rule in rules if rule not in indexed]
    found = None
    if indexed:
        asked = {t for rule in indexed for clause in trigram_query(rule.pattern) for s in clause for t in s}
        hits = stored(candidates(postings(docs, sorted(asked)), indexed), "candidates").withColumnRenamed("doc_id", "id")
        found = _spans(docs.join(hits, docs["doc_id"].eqNullSafe(hits["id"])), indexed)
    if scanned:
        kinds = F.array(*[F.lit(rule.kind) for rule in scanned])
        more = _spans(docs.withColumn("kinds", kinds), scanned)
        found = more if found is None else found.unionByName(more)
    return found.distinct()


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``.

    Rows without secrets stay as they are, as do all other columns, whatever their names.
    """
    spans = find_secrets(docs, rules).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    spans = spans.withColumnRenamed("doc_id", "secret_id")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def cut(done: Column, span: Column) -> Column:
        kept = F.substring("text", (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        mark = F.when(span["start"] >= done["at"], "[secret]").otherwise("")
        return F.struct(
            F.concat(done["text"], kept, mark).alias("text"), F.greatest(done["at"], span["end"]).alias("at")
        )

    def tail(done: Column) -> Column:
        return F.concat(done["text"], F.substring("text", (done["at"] + 1).cast("int"), F.length("text")))

    clean = F.when(spans["spans"].isNull(), docs["text"]).otherwise(F.aggregate(spans["spans"], start, cut, tail))
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(spans["secret_id"]), "left")
    return joined.select(*[clean.alias("text") if c == "text" else docs[c] for c in docs.columns])


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the secrets found: counts, a digest of the basic kinds, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = [rule.kind for rule in BASE_RULES + ISSUER_RULES]
    order = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    spans = find_secrets(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("found")
    )

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(k: int) -> Column:
        return F.size(F.filter("found", lambda s: s["order"] == k)).cast("long")

    none = F.array().cast(spans.schema["found"].dataType)
    rows = docs.select("doc_id").distinct().join(spans, "doc_id", "left").withColumn("found", F.coalesce("found", none))
    base = F.filter("found", lambda s: s["order"] <= len(BASE_RULES))
    return rows.select(
        "doc_id",
        of_kind(1).alias("n_assign"),
        of_kind(2).alias("n_access"),
        of_kind(3).alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
