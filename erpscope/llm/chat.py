"""Chat conversations as training text that parses back to the same turns.

A turn is written as ``<|turn|>role``, a line break, its text and ``<|end|>``.
A text or role could hold such control strings itself. Each turn is therefore
first written as it is and parsed again; where the result differs from the
source, a backslash is put into every ``<|`` of the content, which the parser
takes out. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
# Stands for a line break in a role.
LINE = "<|line|>"
# The role whose texts a model is trained on.
LEARNED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; one more backslash where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit("\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """Array of (role, text) of a formatted conversation, in order.

    Every ``<|turn|>`` starts a turn. Its role ends at the first line break,
    its text at the first ``<|end|>`` after that.
    """
    turns = F.split(formatted, r"<\|turn\|>")

    def read(turn: Column) -> Column:
        body = F.substring_index(turn, END, 1)
        head = F.substring_index(body, "\n", 1)
        role = _unescape(F.replace(head, F.lit(LINE), F.lit("\n")))
        text = F.substring(body, F.length(head) + 2, F.length(body))
        return F.struct(role.alias("role"), _unescape(text).alias("text"))

    return F.transform(F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))), read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, segments.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    nulls first, ties by role and text; repeated rows are turns too. A null
    role or text counts as empty. The texts of
    ``segments`` make up ``formatted``; ``learned`` marks those that are the text of
    an assistant turn, which is the loss mask. Other columns are ignored; an empty
    table gives no rows.
    """
    role = F.coalesce("role", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    read = parse_turns(_render(F.col("role"), F.col("text")))
    safe_role = F.replace(_escape(F.col("role")), F.lit("\n"), F.lit(LINE))
    same = read == F.array(F.struct("role", "text"))
    safe = source.withColumn("same", same).select(
        "conv_id", "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(safe_role).alias("safe_role"),
        F.when(F.col("same"), F.col("text")).otherwise(_escape(F.col("text"))).alias("safe_text"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "safe_role", "safe_text")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), t["safe_role"], F.lit("\n")).alias("text"), F.lit(False).alias("learned")),
        F.struct(t["safe_text"].alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")),
    )))
    whole = safe.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", segments.alias("segments"))
    return whole.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, one row each.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break of every
    turn), loss_chars and loss_sha256 (all text under the loss mask, without
    escapes), formatted_chars.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: _unescape(s["text"]))
    return (
        formatted.withColumn("turns", parse_turns(F.col("formatted")))
        .withColumn("loss", F.array_join(learned, ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
