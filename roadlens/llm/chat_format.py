"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all preceding turns are
context, and only that reply is trained on. Turns after the last reply form a
closing example without a target, so that no turn is lost.

Template, for each turn::

    <|im_start|>ROLE
    TEXT<|im_end|>

``<|`` inside a role or text is written ``<\\|`` (and ``<\\|`` as ``<\\\\|``),
and a line break in a role is written ``<|newline|>``. So neither can forge a
control string, and the original is restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Training examples: conv_id, example (from 0), formatted, loss_start,
    loss_chars (the part of ``formatted`` under the loss mask, in code points
    from 0) and is_last.

    Turns are taken in order of ``turn``, then role and text; null turns come
    first, null roles and texts are empty, and repeated rows are turns of their
    own. The target-less closing example
    has a null loss_start and 0 loss_chars. Rows with a null conv_id form one
    conversation. Each example is built from its own row, so a conversation's
    examples are never in memory together.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(NEWLINE))
    turn = F.struct(F.col("turn"), role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")),
                       lambda i: F.element_at("turns", i)["role"] == TRAINED_ROLE)
    open_end = F.element_at("turns", -1)["role"] != TRAINED_ROLE
    ends = F.when(open_end, F.array_append(replies, F.size("turns"))).otherwise(replies)
    examples = chats.select("conv_id", "turns", F.posexplode(ends).alias("example", "_end"))
    target = F.element_at("turns", F.col("_end"))
    written = F.transform(F.slice("turns", F.lit(1), F.col("_end")),
                          lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n")))
    trained = target["role"] == TRAINED_ROLE
    out = examples.select("conv_id", "example", F.array_join(written, "").alias("formatted"), trained.alias("_trained"),
                          F.length(target["text"]).alias("_chars"), (F.col("_end") == F.size("turns")).alias("is_last"))
    return out.select(
        "conv_id", "example", "formatted",
        F.when(F.col("_trained"), F.length("formatted") - F.col("_chars") - len(END) - 1).alias("loss_start"),
        F.when(F.col("_trained"), F.col("_chars")).otherwise(0).alias("loss_chars"), "is_last")


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted example."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, "\n", 1), F.lit(NEWLINE), F.lit("\n"))).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def chat_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of what its examples say when read back:
    all turns (from the last example) and, in order, all text under the loss
    mask. Two formatted corpora agree where these agree."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")),
                                     lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    reply = F.when(F.col("loss_start").isNotNull(),
                   unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))))
    read = examples.select(
        "conv_id", F.length("formatted").alias("_chars"), F.struct("example", reply.alias("text")).alias("_reply"),
        F.when(F.col("is_last"), F.size(read_turns(F.col("formatted")))).alias("_n"),
        F.when(F.col("is_last"), F.sha2(turns, 256)).alias("_turns"))
    by_chat = read.groupBy("conv_id").agg(
        F.max("_n").cast("long").alias("n_turns"), F.max("_turns").alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list("_reply")), lambda r: F.coalesce(r["text"], F.lit(""))), "")
        .alias("_loss"), F.sum("_chars").cast("long").alias("formatted_chars"))
    return by_chat.select("conv_id", "n_turns", "turns_sha256", F.length("_loss").cast("long").alias("loss_chars"),
                          F.sha2("_loss", 256).alias("loss_sha256"), "formatted_chars")
