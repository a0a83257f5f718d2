"""Chat transcripts from an event log, rendered as training text with a loss mask.

A chat service logs what happens to each message: streamed pieces of text,
edits that replace it and regenerations that start it anew.  Replaying a
conversation's events in order gives its final messages.  The template marks
who speaks, and control strings inside messages are escaped, so the rendered
text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# a turn's opening and closing strings; the last pair serves every other role
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>"), "": ("[TURN] ", " [/TURN]")}
SAYS = " [SAYS] "
_CONTROL = r"(?:</?s>|\[/?(?:INST|TURN)\]|\[SAYS\])"


def escape(text: Column) -> Column:
    """A backslash before every control string."""
    return F.regexp_replace(text, f"({_CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    """The text before :func:`escape`: one backslash less before every control string."""
    return F.regexp_replace(text, rf"\\({_CONTROL})", "$1")


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages ``conversation, message, role, text`` from a log of events.

    The log has ``conversation``, ``sequence``, ``message``, ``role``, ``event``
    and ``text``.  A ``delta`` adds its text to the message, an ``edit``
    replaces the message's text and a ``regenerate`` empties it.  Null text is
    empty; unknown events change nothing.  Events with equal sequence numbers
    are taken in the order of their event names and texts.  The role is that
    of the message's last event.
    """
    event = F.struct("sequence", "event", F.coalesce("text", F.lit("")).alias("text"), "role")
    events = log.groupBy("conversation", "message").agg(F.sort_array(F.collect_list(event)).alias("events"))
    # a message's text is what was added since it was last replaced or emptied
    start = F.array_max(F.transform("events", lambda e, i: F.when(e.event.isin("edit", "regenerate"), i)))
    live = F.col("events")
    parts = F.filter(F.slice(live, F.coalesce("start", F.lit(0)) + 1, F.size(live)),
                     lambda e: e.event.isin("delta", "edit"))
    return (events.withColumn("start", start)
            .select("conversation", "message", F.element_at("events", -1).role.alias("role"),
                    F.array_join(F.transform(parts, lambda e: e.text), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: its ``formatted`` text and ``loss_spans``.

    ``messages`` has ``conversation, message, role, text``.  Turns follow each
    other in the order of ``message``.  ``loss_spans`` are the positions (code
    points, end exclusive) of the assistant's texts, without their marks.
    Null roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    turn, known = None, [r for r in MARKS if r]
    for name in known:
        opening, closing = MARKS[name]
        this = F.concat(F.lit(opening), text, F.lit(closing))
        turn = F.when(role == name, this) if turn is None else turn.when(role == name, this)
    opening, closing = MARKS[""]
    turn = turn.otherwise(F.concat(F.lit(opening), escape(role), F.lit(SAYS), text, F.lit(closing)))
    order = Window.partitionBy("conversation").orderBy("message", "role", "text")
    opening, closing = map(len, MARKS["assistant"])
    placed = (messages.select("conversation", "message", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                              turn.alias("turn"))
              .withColumn("end", F.sum(F.length("turn")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    span = F.when(F.col("role") == "assistant", F.struct(
        (F.col("end") - F.length("turn") + opening).alias("start"), (F.col("end") - closing).alias("end")))
    turns = placed.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("end", "turn", span.alias("span")))).alias("turns"))
    return turns.select("conversation", F.array_join(F.transform("turns", lambda t: t.turn), "").alias("formatted"),
                        F.filter(F.transform("turns", lambda t: t.span), lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: str | Column) -> Column:
    """The turns (``role``, ``text``) of a rendered conversation, read back from its text alone."""
    openings = "|".join(r"\Q" + opening + r"\E" for opening, _ in MARKS.values())
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted

    def turn(part: Column) -> Column:
        found = None
        for role, (opening, closing) in MARKS.items():
            inner = F.substring(part, F.lit(len(opening) + 1), F.length(part) - len(opening) - len(closing))
            # a literal search finds the first unescaped separator, as a role's own ones are escaped
            at = F.length(F.regexp_extract(inner, r"^((?s).*?)(?<!\\)\Q" + SAYS + r"\E", 1))
            this = (F.struct(F.lit(role).alias("role"), unescape(inner).alias("text")) if role else F.struct(
                unescape(F.substring(inner, F.lit(1), at)).alias("role"),
                unescape(F.substring(inner, at + len(SAYS) + 1, F.length(inner))).alias("text")))
            found = (F.when(part.startswith(opening), this) if found is None else
                     found.when(part.startswith(opening), this) if role else found.otherwise(this))
        return found

    parts = F.filter(F.split(formatted, rf"(?<!\\)(?={openings})"), lambda p: p != "")
    return F.transform(parts, turn)


def read_loss_text(formatted: str, loss_spans: str) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(F.col(formatted), (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")
