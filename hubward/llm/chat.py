"""Build training examples from conversations: one per reply, with all prior turns as context."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.llm.columns import text_or_empty

# A turn is formatted as TURN_OPEN, its role, ROLE_CLOSE, its text and TURN_CLOSE.
TURN_OPEN = "<|im_start|>"
ROLE_CLOSE = "<|im_sep|>"
TURN_CLOSE = "<|im_end|>"
# Special tokens that must be escaped: the markers above and those of other common chat templates.
CONTROL_STRINGS = (
    TURN_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)
_ESCAPES = [("&", "&amp;"), *((c, f"&#{ord(c[0])};{c[1:]}") for c in CONTROL_STRINGS)]


def escape(text: Column) -> Column:
    """Escape ampersands and the first character of each control string as character references."""
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore the original text; the exact inverse of :func:`escape`."""
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def build_reply_examples(
    turns: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_task: int = 1000,
) -> DataFrame:
    """Build one example per reply from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, its turn count ``n_turns``, the formatted ``text`` of the reply
    and all preceding turns, and ``is_whole``, which is true if no turn follows. The loss mask
    covers only the reply's text: ``loss_length`` code points from the zero-based ``loss_start``.
    With ``keep_unanswered``, a conversation that does not end in a reply gets an extra example
    containing all its turns and an empty loss span, so that every turn appears in the output.

    Turns are shuffled once and then expanded, one example at a time. Each example is a single
    value, so a conversation must fit in one row. Output size is quadratic in conversation length,
    and conversations with more than ``turns_per_task`` turns are split across several tasks.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls last, and then by
    role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    require_at_least(1, turns_per_task=turns_per_task)
    targets = _build_target_turns(turns, turns_per_task)
    n_turns = F.col("place") + 1
    is_reply = F.col("target.role") == reply_role
    is_whole = n_turns == F.size("written")
    examples = targets.filter(is_reply | (is_whole & F.lit(keep_unanswered))).select(
        "conv_id",
        n_turns.cast("long").alias("n_turns"),
        is_whole.alias("is_whole"),
        F.concat_ws("", F.slice("written", 1, n_turns)).alias("text"),
        F.when(is_reply, F.length(escape(F.col("target.text"))))
        .otherwise(0)
        .alias("loss_length"),
    )
    loss_start = F.length("text") - len(TURN_CLOSE) - F.col("loss_length")
    return examples.withColumn("loss_start", loss_start)


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = F.split(
            F.substr(formatted_turn, F.lit(len(TURN_OPEN) + 1)), re.escape(ROLE_CLOSE)
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.filter(F.split(text, re.escape(TURN_CLOSE)), lambda t: t != ""), parse_turn
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums for each conversation from its formatted examples alone.

    ``n_turns`` and ``turns_sha256`` describe the ``is_whole`` example, with a newline after each
    role and each text, and are null if there is none. ``loss_chars`` and ``loss_sha256`` describe
    all trainable text, unescaped and in order. ``formatted_chars`` is the total length of all
    examples.
    """
    turns = F.when(F.col("is_whole"), parse_turns(F.col("text")))
    loss_text = unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))
    parsed_examples = examples.select(
        "conv_id",
        F.transform(turns, lambda t: F.format_string("%s\n%s\n", t.role, t.text)).alias(
            "lines"
        ),
        F.struct("n_turns", loss_text.alias("text")).alias("trained"),
        F.length("text").alias("length"),
    )
    all_loss_text = F.concat_ws("", F.sort_array(F.collect_list("trained"))["text"])
    return parsed_examples.groupBy("conv_id").agg(
        F.max(F.array_size("lines")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join("lines", ""), 256)).alias("turns_sha256"),
        F.length(all_loss_text).cast("long").alias("loss_chars"),
        F.sha2(all_loss_text, 256).alias("loss_sha256"),
        F.sum("length").alias("formatted_chars"),
    )


def _build_target_turns(turns: DataFrame, turns_per_task: int) -> DataFrame:
    """Return each turn as ``target``, with index ``place`` and all formatted turns ``written``."""
    turn_struct = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    splits = conversations.withColumn("first", F.lit(0))
    if (
        not turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_task)
        .isEmpty()
    ):
        split_starts = F.sequence(
            F.lit(turns_per_task), F.size("turns") - 1, F.lit(turns_per_task)
        )
        long_conversations = conversations.filter(F.size("turns") > turns_per_task)
        splits = splits.union(
            long_conversations.withColumn("first", F.explode(split_starts)).repartition(
                "conv_id", "first"
            )
        )
    exploded_turns = F.posexplode(
        F.slice("turns", F.col("first") + 1, turns_per_task)
    ).alias("step", "target")
    return (
        splits.withColumn("written", F.transform("turns", _format_turn))
        .select("conv_id", "written", "first", exploded_turns)
        .withColumn("place", F.col("first") + F.col("step"))
    )


def _format_turn(turn: Column) -> Column:
    role, text = escape(turn.role), escape(turn.text)
    return F.concat(F.lit(TURN_OPEN), role, F.lit(ROLE_CLOSE), text, F.lit(TURN_CLOSE))
