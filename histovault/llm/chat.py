"""Chat formatting: a finite-state machine over roles, and a template with loss flags.

Everything is DataFrame expressions.  A conversation's turns become text segments; joined, they are
the training text, and a segment's flag says whether its characters count in the loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"


@dataclass(frozen=True)
class ChatTemplate:
    """Which role may follow which, and whose text is learned.

    A turn reads ``<|role|>``, a line break, the text, ``<|end|>``, a line break.
    """

    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<|``, ``<\|``, ``<\\|`` ..., so that no marker is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit("|"), F.lit("&bar;")), F.lit("<"), F.lit("&lt;"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("&lt;"), F.lit("<")), F.lit("&bar;"), F.lit("|")), F.lit("&amp;"), F.lit("&"))


def _first_misplaced(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine; the state is the last role.  Gives the position of the first turn that
    may not stand there, the number of turns if the end comes too early, null if all is well."""
    moves = F.array(*(F.lit(f"{a}\n{b}") for a, bs in template.follows.items() for b in bs))
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong"))

    def step(now: Column, role: Column) -> Column:
        fits = F.array_contains(moves, F.concat(now["state"], F.lit("\n"), role))
        return F.struct(role.alias("state"), (now["at"] + 1).alias("at"), F.coalesce(now["wrong"], F.when(~fits, now["at"])).alias("wrong"))

    return F.aggregate(roles, start, step, lambda now: F.coalesce(now["wrong"], F.when(~now["state"].isin(*template.final), now["at"])))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, learned), ``formatted``, ``misplaced_turn``.

    Turns stand in order of ``turn`` (null first), then role, then text; repeated rows are turns of
    their own.  A null role or text is empty.  Conversations that the state machine rejects are
    formatted all the same; ``misplaced_turn`` says where they break the order (null: nowhere).
    """
    template = template or ChatTemplate()
    turn = F.struct(turns["turn"], F.coalesce(turns["role"], F.lit("")).alias("role"), F.coalesce(turns["text"], F.lit("")).alias("text"))
    grouped = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(OPEN), _escape_role(t["role"]), F.lit(CLOSE + "\n"))
        return F.array(segment(head, F.lit(False)), segment(escape(t["text"]), t["role"].isin(*template.learned)), segment(F.lit(END), F.lit(False)))

    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        _first_misplaced(F.transform("turns", lambda t: t["role"]), template).alias("misplaced_turn"),
    ).select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "misplaced_turn")


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    parts = F.split(formatted, r"<\|", -1)  # an empty start, then a turn and an end mark by turns
    turns = F.filter(parts, lambda _, i: i % 2 == 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, CLOSE, 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(F.substr(part, F.length(role) + len(CLOSE) + 2)).alias("text"))

    return F.transform(turns, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format all conversations and describe each by what can be read back from its output."""
    read = format_conversations(turns, template).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "misplaced_turn",
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "misplaced_turn",
    )
