r"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only
its own text is trained on. Turns after the last assistant turn, and conversations without one,
end in an example that has no trainable text, so the output holds every turn.

The template writes a turn as `### <role>`, a line break, the text and `</turn>` with a line break.
Inside roles and texts, a backslash is put before each backslash and within each control string
(`\###`, `<\/turn>`), so that they cannot be taken for marks and can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>\n"


def escape(text: Column) -> Column:
    """Text in which no control string stands; null counts as empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("###"), F.lit("\\###")), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(turns: DataFrame) -> DataFrame:
    """One row per example of `turns` (conv_id, turn, role, text).

    Columns: conv_id, example (from 0), text, loss_start (from 0) and loss_length, in code points.
    Turns go by `turn`, nulls first; equal ones by role and text. Rows with a null conv_id form one
    conversation. A null role counts as empty. Other columns are not read.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    marked = turns.select(
        "conv_id",
        F.struct("turn", "role", "text").alias("place"),
        F.concat(F.lit(HEAD), role, F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("target"),
    )
    whole = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "head", "body", "target"))).alias("turns"))
    # The place of each turn that ends an example: assistant turns, and the last turn.
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["target"] | (i == F.size("turns")))
    last = F.element_at("turns", F.col("end"))
    examples = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    parts = examples.select("conv_id", "example", F.concat(context, last["head"]).alias("before"), last["body"].alias("body"), last["target"].alias("target"))
    return parts.select(
        "conv_id",
        "example",
        F.concat("before", "body", F.lit(END)).alias("text"),
        F.length("before").alias("loss_start"),
        F.when(F.col("target"), F.length("body")).otherwise(0).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted example."""
    turns = F.split(text, END)
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.regexp_extract(t, r"(?s)^### ([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n", 1)).alias("role"),
            unescape(F.regexp_replace(t, r"(?s)^### [^\\\n]*+(?:\\.[^\\\n]*+)*+\n", "")).alias("text"),
        ),
    )


def summarize(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when they are read back.

    n_turns and turns_sha256 (role, line break, text, line break of every turn) come from the
    last example, which holds all turns; loss_chars and loss_sha256 from the trainable texts of all
    examples in order; formatted_chars counts the characters of all examples.
    """
    trained = unescape(F.expr("substring(text, loss_start + 1, loss_length)"))
    per_example = examples.select("conv_id", "example", "text", F.length("text").cast("long").alias("chars"), trained.alias("trained"))
    whole = per_example.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "trained"))), lambda x: x["trained"]), "").alias("trained"),
    )
    return whole.select("conv_id", "formatted_chars", "trained", read_turns(F.col("text")).alias("turns")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
