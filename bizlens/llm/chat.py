"""Chat formatting from event logs.

A conversation is logged as events: a message is started, grows by streamed
deltas, may be edited or generated anew.  The log is partitioned by message,
each message's events are sorted and folded into its final text, and the
messages of a conversation are rendered with one template.  The template's
control strings are escaped inside texts, so a text can never forge a turn,
and the formatted conversation can be read back without loss.  Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strings that models of common chat templates read as control tokens.
START, BODY, END = "<|start|>", "<|text|>", "<|end|>"
_CONTROL = r"\|(?:start|text|end)\|>|/?s>|/?INST\]"

# events after which a message's earlier text no longer counts
RESETS = ("start", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string
    (and of every string that already looks escaped)."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_CONTROL}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_CONTROL}))", "$1$2")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of event logs.

    ``events`` has conversation, message, seq (order of the log), event
    (start, delta, edit or regenerate), role and text.  Returns conversation,
    message, role and text: the text of the last event that sets one, and the
    deltas after it.  A message without such an event is made of its deltas.
    NULL text is empty; the role is the first one logged.  Events with equal
    seq are taken by event and text.
    """
    event = F.struct("seq", F.col("event").isin(*RESETS).alias("resets"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conversation", "message").agg(
        F.array_sort(F.collect_list(event)).alias("events"),
        F.min_by("role", F.struct("seq", "role")).alias("role"))
    last_reset = F.array_max(F.transform("events", lambda e, i: F.when(e["resets"], i + 1).otherwise(1)))
    counted = F.slice("events", last_reset, F.size("events"))
    return folded.select("conversation", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(counted, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Formatted conversations: one row per conversation with ``formatted``
    and ``loss``, the code point ranges (start, length) of the texts that a
    model is trained to produce, those of the assistant.

    Messages are ordered by ``message``.  One conversation is held in one
    row, as its consumer needs it.
    """
    parts = messages.select(
        "conversation", "message", F.concat(F.lit(START), escape(F.col("role")), F.lit(BODY)).alias("head"),
        escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("learn"))
    so_far = Window.partitionBy("conversation").orderBy("message").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("head") + F.length("body") + len(END)
    parts = parts.withColumn("start", F.sum(length).over(so_far) - F.length("body") - len(END))
    chats = parts.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("message", "head", "body", "learn", "start"))).alias("turns"))
    return chats.select(
        "conversation",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
            t["start"].alias("start"), F.length(t["body"]).cast("long").alias("length"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), BODY, 1)).alias("role"),
        unescape(F.substring_index(p, BODY, -1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """Texts under the loss mask, in order."""
    return F.transform(loss, lambda m: unescape(F.substr(formatted, (m["start"] + 1).cast("int"),
                                                         m["length"].cast("int"))))


def chat_report(events: DataFrame) -> DataFrame:
    """Format logged conversations and describe what reads back from them."""
    chats = render(fold_messages(events)).select(
        F.col("conversation").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learned"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
