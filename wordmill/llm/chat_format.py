"""Conversations as training text with a loss mask, by Spark expressions only.

A conversation's turns are collected, sorted, merged where one role speaks several
times in a row, and written between control strings:

    <|im_start|>user
    first text<|im_next|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

A control string inside a text gets a backslash (``<\\|im_end|>``), and one more if
it had some already, so no text can open or close a turn and ``read_turns`` finds
every turn as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT = "<|im_start|>", "<|im_end|>\n", "<|im_next|>"
#: Stands for a line break in the name of a role, which ends at the first one.
LINE = "<|im_line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _pieces(turn: Column) -> Column:
    """A merged turn cut where the loss mask changes."""
    head = F.concat(F.lit(START), F.replace(escape(turn.role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))

    def text_and_mark(text: Column, i: Column) -> Column:
        mark = F.when(i == F.size(turn.texts) - 1, END).otherwise(NEXT)
        return F.array(F.struct(escape(text).alias("text"), (turn.role == "assistant").alias("learn")), F.struct(mark.alias("text"), F.lit(False).alias("learn")))
    return F.concat(F.array(F.struct(head.alias("text"), F.lit(False).alias("learn"))), F.flatten(F.transform(turn.texts, text_and_mark)))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, pieces, formatted)`` for ``conversations (conv_id, turn, role, text)``.

    ``pieces`` is an array of ``(text, learn)``: the formatted text in order, cut so that
    each part is under the loss mask or not. Only the texts of assistant turns are.

    Turns are ordered by ``turn`` (null first), then by role and text; repeated rows are
    turns of their own. A null role or text counts as empty. Rows without ``conv_id``
    form one conversation. Other columns are ignored. A conversation is one training
    text, so it must fit into one row.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    # Where a role begins to speak; each run up to the next such place is one merged turn.
    begins = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (F.get("turns", i - 1).role != F.get("turns", i - 2).role))

    def merged(begin: Column, i: Column) -> Column:
        end = F.coalesce(F.get("begins", i + 1), F.size("turns") + 1)
        return F.struct(F.get("turns", begin - 1).role.alias("role"), F.transform(F.slice("turns", begin, end - begin), lambda t: t.text).alias("texts"))
    runs = turns.withColumn("begins", begins).select("conv_id", F.transform("begins", merged).alias("runs"))
    pieces = runs.select("conv_id", F.flatten(F.transform("runs", _pieces)).alias("pieces"))
    return pieces.withColumn("formatted", F.array_join("pieces.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``."""
    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda text: F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text")))
    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p.learn), lambda p: unescape(p.text)), "")
