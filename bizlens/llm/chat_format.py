"""Chat formatting: every assistant turn becomes a training example of its own.

An example is the conversation up to and including one reply; only that reply may be
trained on.  Turns are written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  A control string inside a text gets a backslash after its ``<``,
which reading takes out again, so texts survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; a text that holds backslashes there gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on one line, so its line breaks are escaped too."""
    return escape_text(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_text(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def prefix_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One example per assistant turn, with all earlier turns as context.

    ``conversations`` has conv_id, turn, role and text.  Returns conv_id, example (from
    0), formatted, loss_start and loss_length: the span of the trainable reply in code
    points, from 0.  Turns after the last reply, or a conversation without one, close
    with an example whose span is empty, so no turn is lost.  ``is_whole`` marks the
    example that holds the whole conversation.

    Null roles and texts count as empty.  Turns sort by turn (nulls first), then role,
    then text, so repeated turn numbers have a fixed order; repeated rows are turns of
    their own.  Rows without a conv_id form one conversation.  Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), escape_text(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    turns = conversations.select(
        "conv_id",
        F.struct(
            F.col("turn"), role.alias("role"), F.coalesce("text", F.lit("")).alias("raw"),
            F.concat(head, text, F.lit(END + "\n")).alias("block"),
            F.length(head).alias("head_length"), F.length(text).alias("text_length"),
        ).alias("t"),
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    numbered = grouped.select(
        "conv_id", "turns",
        F.filter(
            F.sequence(F.lit(1), F.size("turns")),
            lambda i: (F.get("turns", i - 1)["role"] == trained_role) | (i == F.size("turns")),
        ).alias("ends"),
    )
    each = numbered.select("conv_id", "turns", F.posexplode("ends").alias("example", "end"))
    last = F.get("turns", F.col("end") - 1)
    context = F.array_join(F.slice("turns", F.lit(1), F.col("end") - 1)["block"], "")
    trained = last["role"] == trained_role
    written = each.select(
        "conv_id", "example", context.alias("context"), last.alias("last"),
        trained.alias("trained"), (F.col("end") == F.size("turns")).alias("is_whole"))
    return written.select(
        "conv_id", "example",
        F.concat("context", "last.block").alias("formatted"),
        (F.length("context") + F.col("last.head_length")).alias("loss_start"),
        F.when(F.col("trained"), F.col("last.text_length")).otherwise(0).alias("loss_length"),
        "is_whole",
    )


def loss_text(formatted: Column, loss_start: Column, loss_length: Column) -> Column:
    """The trainable text of an example, as it was before formatting."""
    return unescape_text(F.substring(formatted, loss_start + 1, loss_length))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    body = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turn(block: Column) -> Column:
        line_end = F.locate("\n", block)
        return F.struct(
            _unescape_role(F.substring(
                block, F.lit(len(START) + 1), line_end - len(START) - 1)).alias("role"),
            unescape_text(F.substring(block, line_end + 1, F.length(block))).alias("text"))

    return F.transform(body, turn)


def read_back(examples: DataFrame) -> DataFrame:
    """Conversations recovered from their examples: one row per conversation.

    Returns conv_id, turns (role, text), replies (the trainable texts in order) and
    formatted_chars, the length of all its examples together.
    """
    loss = F.struct("example", loss_text(
        F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("text"))
    return examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("is_whole"), F.col("formatted"))).alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("loss_length") > 0, loss))).alias("replies"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", parse_turns(F.col("whole")).alias("turns"),
        F.col("replies")["text"].alias("replies"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and fingerprint what came back.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break per turn),
    loss_chars, loss_sha256 (all trainable text joined) and formatted_chars.
    """
    back = read_back(prefix_examples(conversations))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("replies", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
