"""Conversations as training text, proven to read back as the turns they came from. Only built-in functions are used.

    conversation = { start, role, "\\n", text, end, "\\n" }

A turn is first rendered as it is and parsed again. If the parser doesn't recover exactly that turn, its content
conflicts with the grammar, and it is rendered with more escaping until the parser does. So ordinary text is never
touched, and no text can forge a turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    expr,
    inline,
    left,
    length,
    lit,
    raise_error,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from climaloom.llm.columns import sanitize_text

# Levels of escaping: none; control strings, and line feeds in a role; those and the ampersand that starts an escape.
VERBATIM, CONTROLS, EVERYTHING = range(3)

_AMPERSAND_ESCAPE = ("&", "&amp;")
_LINE_FEED_ESCAPE = ("\n", "&newline;")


@dataclass(frozen=True)
class ChatTemplate:
    """The strings that mark a turn, and further `reserved` ones that must never appear in the output."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        for control, _ in self._escapes():
            if re.search(r"[&;\n]|^\w*$", control):
                raise ValueError(
                    f"{control!r} can't be a control string: escapes could hide or spell it"
                )

    def render(self, role: Column, text: Column) -> Column:
        """A struct of the `rendered` turn, the `text_chars` that its text takes there, and the level of `escaping`."""
        source = array(struct(role.alias("role"), text.alias("text")))
        attempts = []
        for level in (VERBATIM, CONTROLS, EVERYTHING):
            header = self._escape(role, level, _LINE_FEED_ESCAPE)
            body = self._escape(text, level)
            rendered = concat(
                lit(self.start), header, lit("\n"), body, lit(self.end + "\n")
            )
            fields = (
                rendered.alias("rendered"),
                length(body).alias("text_chars"),
                lit(level).alias("escaping"),
            )
            attempts.append(
                when(self.parse(rendered).eqNullSafe(source), struct(*fields))
            )
        return coalesce(
            *attempts,
            raise_error(f"The control strings of {self} overlap, so it is ambiguous"),
        )

    def parse(self, rendered: Column) -> Column:
        """The turns (`role`, `text`) of a rendered text. A malformed turn is null; so is all after a wrong start."""
        other_controls = "|".join(
            re.escape(control) for control in (self.end, *self.reserved)
        )

        def turn(content: Column) -> Column:
            role = substring_index(content, "\n", 1)
            text = substr(content, length(role) + 2)
            fields = self.unescape(role).alias("role"), self.unescape(text).alias(
                "text"
            )
            return when(
                content.contains("\n") & ~content.rlike(other_controls), struct(*fields)
            )

        def closed(piece: Column) -> Column:
            return when(
                piece.endswith(self.end + "\n"),
                left(piece, length(piece) - len(self.end) - 1),
            )

        pieces = F.filter(
            split(rendered, re.escape(self.start)), lambda _, place: place > 0
        )
        turns = transform(transform(pieces, closed), turn)
        return when(rendered.startswith(self.start) | (rendered == ""), turns)

    def unescape(self, content: Column) -> Column:
        """What a role or text was before it was escaped, at whatever level."""
        for plain, escaped in (*self._escapes(), _LINE_FEED_ESCAPE, _AMPERSAND_ESCAPE):
            content = replace(content, lit(escaped), lit(plain))
        return content

    def _escape(self, content: Column, level: int, *further: tuple[str, str]) -> Column:
        controls = [*self._escapes(), *further]
        for plain, escaped in {
            VERBATIM: [],
            CONTROLS: controls,
            EVERYTHING: [_AMPERSAND_ESCAPE, *controls],
        }[level]:
            content = replace(content, lit(plain), lit(escaped))
        return content

    def _escapes(self) -> list[tuple[str, str]]:
        reserved = (
            (control, f"&reserved{number};")
            for number, control in enumerate(self.reserved)
        )
        return [(self.start, "&start;"), (self.end, "&end;"), *reserved]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Turn rows (`conv_id`, `turn`, `role`, `text`) into one row for each part of a conversation.

    A part spans `turns_per_part` turn numbers, so an endless conversation is shared among tasks; its parts in order
    of `part` add up to the whole. Each has its `text`, `n_turns`, `n_escaped` turns, and `loss_spans`: the `start`
    (from 0) and `length` in code points of every text of a role in `loss_roles`. `round_trip` confirms that the
    assembled text parses into the source turns.

    Turns are ordered by number, null last, then by role and text; repeated rows are all kept. A null role or text is
    empty, and rows with a null id form one conversation. Other columns are ignored.
    """
    last_part = lit(2**63 - 1)
    source = turns.select(
        "conv_id",
        coalesce(expr(f"turn div {turns_per_part:d}"), last_part).alias("part"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    # Shuffling first moves each text once, not both as source and as rendering.
    rendered = source.repartition("conv_id", "part").select(
        "*", inline(array(template.render(col("role"), col("text"))))
    )
    in_order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rendered.withColumn("end", F.sum(length("rendered")).over(so_far))

    start = col("end") - len(template.end) - 1 - col("text_chars")
    span = when(
        col("role").isin(*loss_roles),
        struct(start.alias("start"), col("text_chars").alias("length")),
    )
    entry = struct("end", "rendered", xxhash64("role", "text").alias("digest"))
    parts = placed.groupBy("conv_id", "part").agg(
        sort_array(collect_list(entry)).alias("entries"),
        count("*").alias("n_turns"),
        count_if(col("escaping") > VERBATIM).alias("n_escaped"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )
    recovered = transform(
        template.parse(col("text")), lambda turn: xxhash64(turn["role"], turn["text"])
    )
    round_trip = recovered.eqNullSafe(col("entries.digest")).alias("round_trip")
    assembled = parts.withColumn("text", array_join("entries.rendered", ""))
    return assembled.select(
        "conv_id", "part", "text", "n_turns", "n_escaped", "loss_spans", round_trip
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit formatted conversations from their text and loss spans alone, with one row for each conversation.

    `turns_sha256` digests each parsed turn as role, line feed, text, line feed. `loss_chars` and `loss_sha256` cover
    the unescaped text under the spans. Parts are parsed where they lie; SHA-256 can't be computed in pieces, so what
    is digested then meets in one row.
    """

    def under(span: Column) -> Column:
        return template.unescape(substr("text", span["start"] + 1, span["length"]))

    def whole(field: str) -> Column:
        return array_join(f"parts.{field}", "")

    spelled = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = formatted.withColumn("turns", template.parse(col("text"))).select(
        "conv_id",
        "part",
        "round_trip",
        size("turns").alias("n_turns"),
        length("text").alias("n_chars"),
        array_join(spelled, "").alias("spelled"),
        array_join(transform("loss_spans", under), "").alias("learned"),
    )
    conversations = parts.groupBy("conv_id").agg(
        sort_array(collect_list(struct("part", "spelled", "learned"))).alias("parts"),
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_chars").alias("formatted_chars"),
        every("round_trip").alias("round_trip"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(whole("spelled"), 256).alias("turns_sha256"),
        length(whole("learned")).cast("bigint").alias("loss_chars"),
        sha2(whole("learned"), 256).alias("loss_sha256"),
        "formatted_chars",
        "round_trip",
    )
