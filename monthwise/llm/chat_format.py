"""Rebuild conversations from their event logs and render them as training text.

A turn is written as `<s>role`, a line feed, the text and `</s>`. Control strings inside texts get a backslash
after their first character (one more if they have some already), so the output holds
control strings only where the template puts them, and the texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
CONTROL = r"(/?(?:s>|INST\]))"  # what follows < or [ in <s>, [INST] and their ends


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log of events into the messages that stand at its end.

    `events` has conv_id, seq, message, role, kind and text. A `delta` adds its text to its message, an `edit`
    replaces the text so far, and `regenerate` discards it. Returns conv_id, position (the
    message's first seq), role (the last one named) and text; a message without text is empty. Events are
    applied by seq; of events with the same seq, by kind and text. Null texts are empty.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(event)).alias("log"),
        F.min("seq").alias("position"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
    )
    # Events before the last edit or regeneration no longer count.
    n = F.size("log")
    last = F.array_max(
        F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1))
    )
    rest = F.filter(F.slice("log", last, n), lambda e: e["kind"] != "regenerate")
    return log.select(
        "conv_id", "position", "role", F.array_join(F.transform(rest, lambda e: e["text"]), "").alias("text")
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_mask (start and length, in characters, of assistant texts).

    `messages` has conv_id, position, role and text; messages at the same position are ordered by role
    and text. A null role or text is written as an empty one.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    rows = messages.withColumns({"head": head, "body": escape(F.coalesce("text", F.lit("")))})
    rows = rows.withColumn("turn", F.concat("head", "body", F.lit(CLOSE)))
    order = W.partitionBy("conv_id").orderBy("position", "role", "text")
    before = F.coalesce(F.sum(F.length("turn")).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumns({"begin": before, "number": F.row_number().over(order)})
    span = F.struct((F.col("begin") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    return rows.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("number", "turn"))), lambda t: t["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("loss_mask"),
    )


def read_back(formatted: Column) -> Column:
    """The turns (role and text) that a rendered conversation holds."""
    turns = F.split(formatted, CLOSE)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            F.url_decode(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, mask: Column) -> Column:
    """The text under the loss mask, without the escapes."""
    return F.array_join(
        F.transform(mask, lambda m: unescape(F.substr(formatted, (m["start"] + 1).cast("int"), m["length"].cast("int")))), ""
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Format every conversation of an event log and describe the output as it reads back.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of each turn), loss_chars and
    loss_sha256 (of the text under the loss mask) and formatted_chars.
    """
    out = render(final_messages(events)).withColumns(
        {"turns": read_back(F.col("formatted")), "loss": loss_text(F.col("formatted"), F.col("loss_mask"))}
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
