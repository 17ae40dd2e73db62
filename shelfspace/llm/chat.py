"""Chat transcripts from an event log: fold events into final messages, render them, and read them back.

Events of a conversation, in order of ``seq``, build its messages:

- ``start`` opens message ``message_no`` for a role, with the text so far;
- ``delta`` appends streamed text;
- ``edit`` replaces the whole text;
- ``regenerate`` discards the text, and streaming starts again.

A message's final text is that of its last resetting event and all deltas
after it. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates or tokenizers take as control tokens; a backslash after the bracket breaks them.
CONTROL = r"([<\[])(\\*(?:\|[a-z_]+\|>|/?s>|/?INST\]))"
ESCAPED = r"([<\[])\\(\\*(?:\|[a-z_]+\|>|/?s>|/?INST\]))"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives back the same text, backslashes included."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message_no, role, text) from events (conv_id, seq, message_no, kind, role, text).

    Messages are folded one by one, so a very long conversation is spread over
    many tasks. A null text is empty; the role is that of the last event that
    names one; events with equal seq apply in order of kind and text. Deltas
    without any resetting event build the text alone.
    """
    step = F.struct("seq", F.when(F.col("kind") == "delta", 1).otherwise(0).alias("adds"),
                    F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"), "role")
    folded = events.groupBy("conv_id", "message_no").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    last_reset = F.array_max(F.transform("steps", lambda s, i: F.when(s["adds"] == 0, i).otherwise(0)))
    roles = F.filter("steps", lambda s: s["role"].isNotNull())
    since = F.slice("steps", last_reset + 1, F.size("steps"))
    return folded.select("conv_id", "message_no", F.try_element_at(roles, F.lit(-1))["role"].alias("role"),
                         F.array_join(F.transform(since, lambda s: s["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, segments) from messages (conv_id, message_no, role, text), in order of message_no.

    The formatted conversation is the segments' text put together; ``in_loss``
    marks segments to train on, which are the assistant's texts. A null role is
    written as an empty one; a role is a name without line breaks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("message_no", escape(role).alias("role"), escape(text).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    part = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
    segments = F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(BEGIN), t["role"], F.lit("\n")), F.lit(False)), part(t["text"], t["role"] == "assistant"),
        part(F.lit(END), F.lit(False))))
    return turns.select("conv_id", F.flatten(segments).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The whole conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed_turns(text: Column) -> Column:
    """(role, text) of every turn of a formatted conversation, unescaped."""
    bodies = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t.startswith(BEGIN))
    return F.transform(bodies, lambda t: F.struct(
        unescape(F.regexp_extract(t, r"^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read back from it: turns, text under the loss mask and sizes."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"]))
    read = (rendered.withColumn("formatted", formatted()).withColumn("turns", parsed_turns(F.col("formatted")))
            .withColumn("learnt", F.array_join(learnt, "")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
