"""Chat formatting with column expressions only.

A finite-state machine over the roles of a conversation checks the order of its
turns.  A declarative template turns every conversation into text segments,
each with a flag that says whether its text counts towards the training loss.
Control characters inside texts and roles are escaped, so a formatted
conversation can be read back without loss.

Rows are ordered by turn; rows that share a turn number follow each other by
role and text.  Null roles and texts count as empty.  A conversation whose
order breaks the rules is still formatted, with the position of the first turn
out of order in ``fault_turn``.  Only the named columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, which roles are learned, and which role may follow which.

    Every mark starts with one of the ``escapes``, so no text can imitate a mark.
    """

    role_open: str = "<turn "
    role_close: str = ">\n"
    turn_close: str = "</turn>\n"
    escapes: tuple[tuple[str, str], ...] = (("\\", "\\0"), ("<", "\\1"), (">", "\\2"))
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})

    def escape(self, text: Column) -> Column:
        for char, code in self.escapes:
            text = F.replace(text, F.lit(char), F.lit(code))
        return text

    def unescape(self, text: Column) -> Column:
        for char, code in reversed(self.escapes):
            text = F.replace(text, F.lit(code), F.lit(char))
        return text


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(),
                 conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation: ``segments`` (text and loss flag, in order) and
    ``fault_turn`` (1 for the first turn; null if every turn is in order)."""
    ordered = (turns.groupBy(conversation).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")))).alias("_turns")))

    allowed = [before + "\n" + after for before, many in template.follows.items() for after in many]

    def step(state: Column, one: Column) -> Column:
        broken = ~F.concat(state["role"], F.lit("\n"), one["role"]).isin(allowed)
        return F.struct(
            one["role"].alias("role"), (state["at"] + 1).alias("at"),
            F.when(state["fault"].isNull() & broken, state["at"] + 1)
            .otherwise(state["fault"]).alias("fault"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("at"),
                     F.lit(None).cast("int").alias("fault"))
    fault = F.aggregate("_turns", start, step, lambda state: state["fault"])

    def segment(body: Column, loss: Column) -> Column:
        return F.struct(body.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        segment(F.concat(F.lit(template.role_open), template.escape(t["role"]),
                         F.lit(template.role_close)), F.lit(False)),
        segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.turn_close), F.lit(False)))))
    return ordered.select(conversation, segments.alias("segments"), fault.alias("fault_turn"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role and text) of a formatted conversation, read back from its text."""
    parts = F.split(formatted, "\\Q" + template.turn_close + "\\E")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)  # nothing follows the last mark

    def parse(part: Column) -> Column:
        role = F.substring_index(part, template.role_close, 1)
        skipped = F.length(role) + len(template.role_close)
        return F.struct(
            template.unescape(F.substr(role, F.lit(len(template.role_open) + 1))).alias("role"),
            template.unescape(F.substr(part, skipped + 1)).alias("text"))

    return F.transform(turns, parse)


def learned_text(segments: str = "segments", template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss flags, without escapes."""
    return template.unescape(F.array_join(F.transform(
        F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format every conversation and read it back: turn and loss-text digests and sizes."""
    formatted = format_chats(turns).select("conv_id", "fault_turn", formatted_text().alias("_all"),
                                           learned_text().alias("_learned"))
    read = formatted.select("*", read_turns(F.col("_all")).alias("_turns"))
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned"), 256).alias("loss_sha256"),
        F.length("_all").cast("long").alias("formatted_chars"),
        F.col("fault_turn"))
