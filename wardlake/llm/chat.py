"""Training examples from conversations: one for each reply, with all turns before it as context.

A turn is written as ``<|role|>``, a line feed, its text and ``</s>`` with a line
feed; roles are URL-encoded. Where a text itself holds the start of such a mark, a backslash is put
inside it, and one more where backslashes stand there already. So marks in texts
never act as marks, and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
END = "</s>\n"
#: Control strings that texts must not be able to forge: the template's own and those of common chat formats.
_MARK = r"(\||/?s>|/?SYS>>|<SYS>>|/?INST\])"
_OPEN = r"([<\[])"


def format_conversations(turns: DataFrame, reply_role: str = ASSISTANT) -> DataFrame:
    """Expand conversations into examples in which only the last reply is learned.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by number, then role and text, and repeated rows
    stay. A null role or text counts as empty. Returns ``conv_id``, ``example``
    (the turn's place, from 1), ``text``, and the span to learn from as
    ``loss_start`` and ``loss_length`` in characters. Turns after the last reply
    end in one more example with nothing to learn, so that no turn is lost.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    head, body = F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>\n")), escaped(text)
    marked = turns.select(
        "conv_id", (role == reply_role).alias("reply"), F.concat(head, body, F.lit(END)).alias("written"),
        F.length(head).alias("head"), F.length(body).alias("body"), F.row_number().over(order).alias("example"),
        F.lead(F.lit(False), 1, True).over(order).alias("last"))
    so_far = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = marked.withColumn("before", F.sum(F.length("written")).over(so_far) - F.length("written"))
    whole = whole.withColumn("text", F.array_join(F.collect_list("written").over(so_far), ""))
    learned = F.when(F.col("reply"), F.col("body")).otherwise(0)
    return whole.where("reply or last").select(
        "conv_id", "example", "text", (F.col("before") + F.col("head")).alias("loss_start"), learned.alias("loss_length"))


def escaped(text: Column) -> Column:
    """Text in which no control string is left whole."""
    return F.regexp_replace(text, _OPEN + r"(\\*)" + _MARK, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _OPEN + r"(\\*)\\" + _MARK, "$1$2$3")


def read_examples(examples: DataFrame) -> DataFrame:
    """Conversations as their examples hold them.

    Returns per ``conv_id``: ``turns`` (array of ``role`` and ``text``), ``learned``
    (all text under the loss spans, in order) and ``formatted_chars`` (length of
    all examples).
    """
    span = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    rows = examples.select("conv_id", "example", "text", span.alias("span"))
    whole = rows.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", "span"))).alias("spans"))

    def turn(written: Column) -> Column:
        head = F.locate("|>\n", written)
        return F.struct(F.url_decode(written.substr(F.lit(3), head - 3)).alias("role"),
                        unescaped(written.substr(head + 3, F.length(written))).alias("text"))

    written = F.split("text", END, -1)
    turns = F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)
    return whole.select("conv_id", turns.alias("turns"), F.array_join("spans.span", "").alias("learned"), "formatted_chars")
