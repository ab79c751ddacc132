r"""Training examples from conversations by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only its
text is trained on.  A turn is written as::

    <s>[INST] role [/INST] text </s>

Where a role or text holds one of the four control strings, a backslash is put behind its first
character, and one more where some are there already.  So written text never reads as control
strings, and taking one backslash out gives the original.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN = r"(?s)<s>\[INST\] (.*?) \[/INST\] (.*?) </s>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*/?(?:s>|INST\]))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*/?(?:s>|INST\]))", r"$1$2")


def expand_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, example, whole, formatted, loss_start, loss_end)`` from ``(conv_id, turn, role, text)``.

    ``example`` is the number of turns in the example, and the code points of ``formatted`` from
    ``loss_start`` up to ``loss_end`` are trained on.  ``whole`` marks a conversation's longest
    example.  If its last turn isn't an assistant's, that one has nothing to train on (start and
    end are 0) and is there so no turn is lost.

    Turns are ordered by ``turn``, nulls first, then role and text; repeated rows stay.  A null
    role or text is empty.  A conversation is put together in one task, since each of its examples
    holds all earlier turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    before = F.transform("turns", lambda t: F.concat(F.lit("<s>[INST] "), escaped(t["role"]), F.lit(" [/INST] ")))
    texts = F.transform("turns", lambda t: escaped(t["text"]))
    numbers = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda k: (k == F.size("turns")) | (F.element_at("turns", k)["role"] == "assistant"),
    )
    parts = rows.select("conv_id", "turns", before.alias("before"), texts.alias("texts"), F.explode(numbers).alias("example"))
    written = F.zip_with("before", "texts", lambda a, b: F.concat(a, b, F.lit(" </s>")))
    trained = F.element_at("turns", F.col("example"))["role"] == "assistant"
    end = F.length("formatted") - len(" </s>")
    return (
        parts.withColumn("formatted", F.array_join(F.slice(written, F.lit(1), F.col("example")), ""))
        .withColumn("loss_end", F.when(trained, end).otherwise(0))
        .withColumn("loss_start", F.when(trained, end - F.length(F.element_at("texts", F.col("example")))).otherwise(0))
        .select("conv_id", "example", (F.col("example") == F.size("turns")).alias("whole"), "formatted", "loss_start", "loss_end")
    )


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` pairs written in ``formatted``."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescaped(r).alias("role"), unescaped(t).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from the formatted text."""
    examples = expand_conversations(turns)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = examples.withColumn("turns", F.when(F.col("whole"), read_turns(F.col("formatted")))).select(
        "conv_id",
        "example",
        F.size("turns").cast("long").alias("n"),
        F.sha2(F.array_join(lines, ""), 256).alias("digest"),
        F.length("formatted").cast("long").alias("chars"),
        unescaped(loss).alias("loss"),
        "whole",
    )
    trained = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("whole"), F.col("n"))).alias("n_turns"),
            F.max(F.when(F.col("whole"), F.col("digest"))).alias("turns_sha256"),
            trained.alias("loss"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
