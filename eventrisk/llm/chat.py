"""Format conversations as training text with a loss flag for every segment.

A template states, as data, which roles may follow each other, which strings
mark a turn, and whose words are learned. The turns of a conversation run
through the template's finite-state machine and come out as segments of text;
the segments joined are the formatted conversation.

Marks inside a text are escaped reversibly: every ``<`` followed by bars gets
one more bar, so ``<|`` with a single bar is always a mark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE_FEED = "<|n|>"  # in a role, which ends with its line


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, learned roles and turn order. Marks start with ``<|`` and a letter."""

    start: str = START
    end: str = END
    learned: tuple[str, ...] = ("assistant",)
    first: tuple[str, ...] = ("system", "user")
    next: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE_FEED))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(LINE_FEED), F.lit("\n")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and whether its turns are ``in_order``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, role and text, null first, so
    ties and repeated rows have a fixed order and all are kept. Null roles and
    texts count as empty; rows with a null ``conv_id`` form one conversation.
    Each segment has its ``text`` and ``loss``: true for what a model learns to
    write. Turns out of order are formatted all the same and flagged.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    allowed = {("", r) for r in template.first} | {(a, b) for a, after in template.next.items() for b in after}
    moves = F.array(*[F.struct(F.lit(a).alias("after"), F.lit(b).alias("role")) for a, b in sorted(allowed)])
    # The machine's state is the role it saw last; a null state means that a turn was out of order.
    state = F.aggregate("turns", F.lit(""), lambda at, t: F.when(
        F.array_contains(moves, F.struct(F.coalesce(at, F.lit("\n")).alias("after"), t["role"].alias("role"))), t["role"]))

    def segments(t: Column) -> Column:
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        said = F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss"))
        return F.array(mark(F.concat(F.lit(template.start), _escape_role(t["role"]), F.lit("\n"))), said,
                       mark(F.lit(template.end + "\n")))

    return talks.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                        F.coalesce(state.isin(*template.last), F.lit(False)).alias("in_order"))


def formatted_text(segments: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss flags, unescaped and joined."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns in a formatted conversation as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, f"\\Q{template.end}\\E\n"), lambda part: part != "")
    after = len(template.start) + 1

    def turn(part: Column) -> Column:
        line_end = F.instr(part, F.lit("\n"))
        role = F.substring(part, F.lit(after), line_end - F.lit(after))
        return F.struct(_unescape_role(role).alias("role"),
                        unescape(F.substring(part, line_end + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)
