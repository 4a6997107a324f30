"""Format conversations for chat training so that they can be read back.

A turn is written as ``[INST]role[/INST]text</s>``. The written turn is parsed
again by the grammar's own parser; if role and text do not come back exactly,
because they hold a control string or something like an escaped one, their
control strings get an escaping backslash. A conversation is given out only if
all its turns come back from the finished text.

Everything is a native expression; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
#: A control string with any number of backslashes after its first character.
CONTROL = r"([\[<])(\\*)(/?INST\]|/s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    """Add a backslash to each control string; :func:`unescape` takes it away."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`; it may also change a text that was never escaped."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    """One turn between its control strings."""
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, read from left to right."""
    pieces = F.split(formatted, END)
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, CLOSE, 1)
        role = F.substr(head, F.lit(len(OPEN) + 1))
        text = F.substr(piece, F.length(head) + len(CLOSE) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def format_turn(role: Column, text: Column) -> Column:
    """A turn as it stands if that reads back identically, else with its control strings escaped."""
    plain = render(role, text)
    same = parse(plain) == F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.when(same, plain).otherwise(render(escape(role), escape(text)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row (conv_id, formatted) per conversation of ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, null first, ties by role and text; repeated rows stay
    repeated turns. A null role or text is empty. An empty table gives no rows.
    A conversation that did not read back identically would raise an error.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    written = written.withColumn("written", format_turn(F.col("role"), F.col("text")))
    talks = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "written"))).alias("t"))
    formatted = talks.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: t["written"]), "").alias("formatted"),
        F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    )
    same = parse(F.col("formatted")) == F.col("source")
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation does not read back identically")))
    return formatted.select("conv_id", checked.alias("formatted"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digest of every formatted conversation, from what its text reads back as.

    The loss mask lies on the texts of the assistant's turns.
    """
    read = formatted.withColumn("turns", parse(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"])
    loss = F.array_join(learnt, "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
