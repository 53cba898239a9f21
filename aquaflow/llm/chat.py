"""Training texts from an event log of conversations.

A log holds what happened to messages, not the messages: streamed deltas,
edits, regenerated answers.  The log is folded into final messages and
rendered with turn markers and a loss mask over the assistant's texts.  All
steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """The text without ``<|`` and with doubled backslashes; a role's line breaks are escaped too."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    plain = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\|"), F.lit("|")), F.lit("\\n"), F.lit("\n")))
    return F.array_join(plain, "\\")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold the log into one row per message.

    ``events`` has ``conv_id``, ``message`` (position in the conversation),
    ``seq`` (order of the log), ``kind``, ``role`` and ``text``.  Kind ``start``
    opens a message, or a new attempt that replaces the old one; ``edit`` puts a
    text in the place of all before; ``delta`` adds to the end.  Repeated
    deliveries of an event count once, a null text is empty, and the role is
    that of the last event that has one.  Returns ``conv_id``, ``message``,
    ``role`` and ``text``.
    """
    event = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    anew = F.max(F.when(F.col("kind") != "delta", F.col("seq")))
    return (events.groupBy("conv_id", "message")
            .agg(F.array_sort(F.collect_set(event)).alias("log"), F.coalesce(anew, F.min("seq")).alias("anew"),
                 F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
            .select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.transform(F.filter("log", lambda e: e.seq >= F.col("anew")), lambda e: e.text),
                                 "").alias("text")))


def rendered(messages: DataFrame) -> DataFrame:
    """One training text per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start and end, in
    characters, of each assistant text in ``formatted``.
    """
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    text = escaped(F.col("text"))
    turn = F.struct("message", F.concat(head, text, F.lit(CLOSE)).alias("shown"), F.length(head).alias("head"),
                    F.length(text).alias("chars"), (F.col("role") == "assistant").alias("learned"))
    nothing = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,stop:int>>))")

    def placed(so_far, t):
        start = so_far.at + t["head"]
        span = F.array(F.struct(start.alias("start"), (start + t["chars"]).alias("stop")))
        return F.struct((start + t["chars"] + len(CLOSE)).alias("at"),
                        F.when(t["learned"], F.concat(so_far.spans, span)).otherwise(so_far.spans).alias("spans"))

    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.array_join(F.transform("turns", lambda t: t["shown"]), "").alias("formatted"),
                    F.aggregate("turns", nothing, placed)["spans"].alias("loss_spans")))


def format_log(events: DataFrame) -> DataFrame:
    """Fold the event log and render it: :func:`final_messages`, :func:`rendered`."""
    return rendered(final_messages(events))


def read_back(formatted: DataFrame) -> DataFrame:
    """Take rendered texts apart again.

    Adds ``turns`` (role and text of each message) and ``learned`` (the texts
    under the loss mask), both unescaped.
    """
    shown = F.slice(F.split("formatted", r"<\|im_end\|>\n"), 1, F.size(F.split("formatted", r"<\|im_end\|>\n")) - 1)

    def turn(part):
        role = F.substring_index(part, "\n", 1)
        return F.struct(unescaped(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"),
                        unescaped(F.substr(part, F.length(role) + 2)).alias("text"))

    return formatted.withColumns({
        "turns": F.transform(shown, turn),
        "learned": F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", s.start + 1, s.stop - s.start)))})


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what :func:`read_back` finds, per conversation."""
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
