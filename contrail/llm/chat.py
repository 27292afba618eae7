"""Chat formatting with one training example for each assistant turn.

Each example holds all turns up to one assistant turn, and only that reply is trainable. Turns
are marked by control strings; control strings inside texts are escaped, so that the turns can be
read back from an example and no text can pose as a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TRAINED_ROLE = "assistant"

#: What follows the first character of control strings: those above, and those of other common chat templates.
_CONTROL = r"(?:/?s>|/?INST\]|/?SYS>>|\|[A-Za-z0-9_]+\|>)"


def escape(text: Column) -> Column:
    r"""Put a backslash behind the first character of each control string, escaped ones too."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def reply_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id, turn, role, text``) to one example for each assistant turn.

    Returns ``conv_id``, ``n_turns`` of the example, its ``text``, the trainable part as ``loss_start`` and
    ``loss_end`` (characters, end exclusive), and ``complete``, true for the example that holds the whole conversation.
    Turns after the last assistant turn come in one more example with nothing to train, so no turn is lost.

    Turns are in order of ``turn``, then role and text; repeated rows are turns of their own. A null role or text counts
    as empty, a null ``conv_id`` as one conversation. Other columns are not read. An example is one value, so a single
    conversation must fit into a task.
    """
    empty = F.lit("")
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))
    marked = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(MESSAGE), escape(t["text"]), F.lit(END)))
    trained = F.transform("turns", lambda t: t["role"] == TRAINED_ROLE)
    last = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at(trained, i) | (i == last))
    examples = (ordered.select("conv_id", marked.alias("marked"), trained.alias("trained"), targets.alias("targets"))
                .select("conv_id", "marked", "trained", F.explode("targets").alias("n_turns")))
    reply = F.element_at("marked", F.col("n_turns"))
    text = F.concat_ws("", F.slice("marked", F.lit(1), F.col("n_turns")))
    before_reply = len(TURN) + len(TRAINED_ROLE) + len(MESSAGE)
    loss_end = F.length("text") - len(END)
    return (examples.select("conv_id", "n_turns", text.alias("text"), F.length(reply).alias("reply_chars"),
                            F.element_at("trained", F.col("n_turns")).alias("trains"), (F.col("n_turns") == F.size("marked")).alias("complete"))
            .select("conv_id", "n_turns", "text",
                    F.when(F.col("trains"), F.length("text") - F.col("reply_chars") + before_reply).otherwise(loss_end).alias("loss_start"),
                    loss_end.alias("loss_end"), "complete"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of ``role, text``."""
    return F.transform(F.slice(F.split(text, r"<\|start\|>"), 2, 1 << 30), lambda t: F.struct(
        unescape(F.substring_index(t, MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, MESSAGE, -1), END, 1)).alias("text")))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its examples.

    ``turns_sha256`` covers role and text of all turns, each followed by a line feed; ``loss_sha256`` and ``loss_chars``
    the trainable text of all examples in order; ``formatted_chars`` adds up the examples' lengths.
    """
    turns = F.when(F.col("complete"), F.concat_ws("", F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))))
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select("conv_id", "n_turns", F.length("text").alias("chars"), F.sha2(turns, 256).alias("turns_sha256"), loss.alias("loss"))
    joined = F.concat_ws("", F.transform(F.array_sort(F.collect_list(F.struct("n_turns", "loss"))), lambda x: x["loss"]))
    return (read.groupBy("conv_id").agg(F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                                        joined.alias("loss"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_examples"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_examples"))
