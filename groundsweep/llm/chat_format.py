"""Chat transcripts in one marked-up text each, that a parser reads back to the same turns.

A turn is rendered as ``<|im_start|>role``, a line feed, its text and
``<|im_end|>`` with a line feed. Each rendered turn is parsed again. If that
doesn't give the source, the text holds something the grammar would take for
its own marks; a backslash then goes into every ``<|`` of it (``<\\|``), one more
where there are some already, and the parser takes it out. In a role, ``<``,
backslashes and line feeds are always written as ``\\l``, ``\\b`` and ``\\n``.

Only DataFrame functions are used. Rows of a conversation are ordered by turn
(nulls first), then by role and text, so repeated rows keep a fixed place. A
null role or text counts as empty. The rows of a null ``conv_id`` are one
conversation. A conversation is one value in the result, so one task holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")), F.lit("<"), F.lit("\\l"))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("\\l"), F.lit("<")), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def rendered_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), escape_role(role), F.lit("\n"), text, F.lit(END + "\n"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    blocks = F.split(formatted, r"<\|im_start\|>")

    def turn(block: Column) -> Column:
        body = F.substr(block, F.instr(block, "\n") + 1)
        return F.struct(unescape_role(F.substring_index(block, "\n", 1)).alias("role"),
                        unescape_text(F.substring_index(body, END, 1)).alias("text"))

    return F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), turn)


def formatted_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                            text: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the start and length in ``formatted`` of each text that a
    model learns to write, in order.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    same = parsed_turns(rendered_turn(F.col("role"), F.col("text"))) == source
    rows = rows.withColumn("safe", F.when(same, F.col("text")).otherwise(escape_text(F.col("text"))))
    rows = rows.withColumn("rendered", rendered_turn(F.col("role"), F.col("safe")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ended = F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tail = F.length("safe") + len(END) + 1
    placed = rows.select("conv_id", "rendered", ended.alias("ended"), F.when(
        F.col("role") == learned_role, F.struct((ended - tail).alias("start"), F.length("safe").cast("long").alias("length"))).alias("loss"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("ended", "rendered", "loss"))).alias("turns")).select(
        "conv_id", F.array_join(F.col("turns.rendered"), "").alias("formatted"),
        F.array_compact(F.col("turns.loss")).alias("loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and checksums of all conversations, read back from their formatted texts."""
    done = formatted_conversations(turns)
    done = done.withColumn("turns", parsed_turns(F.col("formatted"))).withColumn("loss", F.array_join(F.transform(
        "loss_spans", lambda s: unescape_text(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
