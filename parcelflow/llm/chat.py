"""Turn conversations into training examples: one per assistant reply, with all turns before it as
context and only the reply trainable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Places inside control strings of common chat templates, and before backslashes, where a
# backslash is put: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
ESCAPED_AT = r"(?=\\)|(?<=<)(?=\||/?s>|</?SYS>>|/?SYS>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    """Break control strings inside a text with backslashes; ``unescape`` gives the text back."""
    return F.regexp_replace(text, ESCAPED_AT, r"\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given: drop each backslash and keep the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text", reply_role: str = "assistant") -> DataFrame:
    """Rows ``(conversation, example, context, target)``, one for each turn of ``reply_role``.

    A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``. ``context`` holds all earlier turns
    and the opening of the reply; ``target`` holds the reply and its end mark, and is the only part
    to train on. Roles and texts are escaped, so marks in them can't end or open a turn. Turns are
    ordered by number, ties by role and text; null roles and texts are empty and repeated rows are
    repeated turns. When turns follow the last reply, a last example holds the whole conversation
    as context and has an empty target, so no turn is lost.
    """
    clean = turns.select(
        F.col(conversation).alias("_id"), F.col(turn).alias("_turn"), F.coalesce(role, F.lit("")).alias("_role"),
        F.coalesce(text, F.lit("")).alias("_text"))
    packed = (clean.groupBy("_id")
              .agg(F.sort_array(F.collect_list(F.struct("_turn", "_role", "_text"))).alias("_turns"))
              .select("_id", F.transform("_turns", lambda t: F.struct(
                  (t["_role"] == reply_role).alias("reply"),
                  F.concat(F.lit(TURN), escape(t["_role"]), F.lit(TEXT)).alias("head"),
                  F.concat(escape(t["_text"]), F.lit(END)).alias("body"))).alias("_turns")))
    # One more entry stands for the end of the conversation.
    stops = packed.select("_id", "_turns", F.explode(F.sequence(F.lit(1), F.size("_turns") + 1)).alias("_at"))
    here, last = F.get("_turns", F.col("_at") - 1), F.get("_turns", F.size("_turns") - 1)
    ended = F.col("_at") > F.size("_turns")
    before = F.array_join(F.transform(F.slice("_turns", F.lit(1), F.col("_at") - 1),
                                      lambda t: F.concat(t["head"], t["body"])), "")
    return (stops.where(F.when(ended, ~last["reply"]).otherwise(here["reply"]))
            .select(F.col("_id").alias(conversation), F.col("_at").alias("example"),
                    F.concat(before, F.coalesce(here["head"], F.lit(""))).alias("context"),
                    F.coalesce(here["body"], F.lit("")).alias("target")))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text as an array of ``(role, text)``, unescaped."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, 1 << 30)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def summarize_examples(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read conversations back from their examples, as a check that formatting loses nothing.

    Per conversation: ``n_turns`` and ``turns_sha256`` (of role, line break, text and line break of
    each turn) from the longest example, ``loss_chars`` and ``loss_sha256`` of all trainable text in
    order, and ``formatted_chars`` over all examples.
    """
    packed = examples.groupBy(conversation).agg(
        F.max_by(F.concat("context", "target"), "example").alias("_whole"),
        F.array_sort(F.collect_list(F.struct("example", "target"))).alias("_targets"),
        F.sum(F.length("context") + F.length("target")).cast("long").alias("formatted_chars"))
    loss = F.array_join(F.transform("_targets", lambda t: unescape(F.substring_index(t["target"], END, 1))), "")
    lines = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (packed.select(conversation, "formatted_chars", read_turns(F.col("_whole")).alias("_read"), loss.alias("_loss"))
            .select(conversation, F.size("_read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
