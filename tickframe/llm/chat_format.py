"""Render conversations with a chat template so that parsing recovers the original turns exactly.

The grammar is ``turn*``, where a turn is an opening marker, text without any marker, and a closing marker. Each turn
is rendered, parsed and compared with its source at increasing escape levels until it round-trips, so text that does
not conflict with the grammar is left unchanged. Only built-in DataFrame functions are used.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.columns import let, null_to_empty

_ESCAPE = "&"


def _to_entity(character: str) -> str:
    return f"{_ESCAPE}#{ord(character)};"


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: F.replace(acc, F.lit(old), F.lit(replacements[old])),
        replacements,
        text,
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers: an opener and closer for each of ``roles``, and a prefix, separator and suffix for other roles.

    The first character of a marker must not occur inside any marker, so that markers cannot overlap. A marker in
    a text is escaped by replacing that character with a numeric entity.
    """

    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "<s>", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    loss_role: str = "assistant"

    def __post_init__(self) -> None:
        inner = "".join(marker[1:] for marker in self._markers()) + "&#;0123456789"
        if len(set(self._markers())) < len(self._markers()) or any(
            marker[:1] in inner for marker in self._markers()
        ):
            raise ValueError(
                "markers must differ, and start with a character that no marker or entity contains"
            )

    def _markers(self) -> list[str]:
        return [
            *(marker for _, *markers in self.roles for marker in markers),
            *self.other_role,
        ]

    def _escapings(self) -> list[Callable[[Column], Column]]:
        """Return escape functions from weakest to strongest: none, markers, and the escape character then markers."""
        marker_escapes = {
            marker: _to_entity(marker[0]) + marker[1:] for marker in self._markers()
        }
        levels = ({}, marker_escapes, {_ESCAPE: _to_entity(_ESCAPE)} | marker_escapes)
        return [lambda text, level=level: _replace_all(text, level) for level in levels]

    def unescape(self, text: Column) -> Column:
        """Restore the original text, regardless of the escape level used to render it."""
        characters = [*sorted({marker[0] for marker in self._markers()}), _ESCAPE]
        return _replace_all(
            text, {_to_entity(character): character for character in characters}
        )

    def _render(self, turn: Column, escape: Callable[[Column], Column]) -> Column:
        role, text = turn["role"], escape(turn["text"])
        prefix, separator, suffix = map(F.lit, self.other_role)
        openers = [F.when(role == name, opener) for name, opener, _ in self.roles]
        closers = [F.when(role == name, closer) for name, _, closer in self.roles]
        header = F.coalesce(*openers, F.concat(prefix, escape(role), separator))
        return F.concat(header, text, F.coalesce(*closers, suffix))

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into turns, each with ``role``, ``text`` and its header, body and total lengths."""
        marker_re = "|".join(map(re.escape, self._markers()))
        opener_re = "|".join(re.escape(opener) for _, opener, _ in self.roles)
        prefix, separator, _ = self.other_role
        # Consume plain text in runs, checking for a marker only at characters that could start one.
        start_chars = re.escape(
            "".join(sorted({marker[0] for marker in self._markers()}))
        )
        text_re = (
            f"[^{start_chars}]*+(?:(?!{marker_re})[{start_chars}][^{start_chars}]*+)*+"
        )
        turn_re = f"({opener_re}|{re.escape(prefix)}{text_re}(?:{marker_re}))({text_re})(?:{marker_re})"

        def parse_turn(full_match: Column, header: Column, body: Column) -> Column:
            other = F.substr(
                header,
                F.lit(len(prefix) + 1),
                F.length(header) - len(prefix) - len(separator),
            )
            role = F.coalesce(
                *(F.when(header == opener, name) for name, opener, _ in self.roles),
                self.unescape(other),
            )
            length_fields = {
                "head_chars": header,
                "body_chars": body,
                "chars": full_match,
            }
            return F.struct(
                role.alias("role"),
                self.unescape(body).alias("text"),
                *(F.length(part).alias(name) for name, part in length_fields.items()),
            )

        def parse_turns(text: Column) -> Column:
            groups = (
                F.regexp_extract_all(text, F.lit(turn_re), group).alias(f"g{group}")
                for group in range(3)
            )
            return F.transform(
                F.arrays_zip(*groups),
                lambda match: parse_turn(match["g0"], match["g1"], match["g2"]),
            )

        return let(formatted, parse_turns)

    def render(self, turn: Column) -> Column:
        """Render a turn (``role``, ``text``) using the weakest escape level that round-trips through the parser."""

        def check_round_trip(rendered: Column) -> Column:
            parsed = F.transform(
                self.parse(rendered),
                lambda t: F.struct(t["role"], t["text"], t["chars"]),
            )
            return F.when(
                parsed
                == F.array(F.struct(turn["role"], turn["text"], F.length(rendered))),
                rendered,
            )

        candidates = (
            let(self._render(turn, escape), check_round_trip)
            for escape in self._escapings()
        )
        return F.coalesce(
            *candidates, F.raise_error("a turn does not survive the round trip")
        )

    def loss_spans(self, parsed: Column) -> Column:
        """Return the half-open character spans included in the training loss, given the result of ``parse``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["offset"] + turn["head_chars"]
            span = F.struct(
                start.alias("start"), (start + turn["body_chars"]).alias("end")
            )
            spans = acc["spans"]
            spans = F.when(
                turn["role"] == self.loss_role, F.array_append(spans, span)
            ).otherwise(spans)
            return F.struct(
                (acc["offset"] + turn["chars"]).alias("offset"), spans.alias("spans")
            )

        initial = F.struct(F.lit(0), F.array()).cast(
            "struct<offset: int, spans: array<struct<start: int, end: int>>>"
        )
        return F.aggregate(parsed, initial, accumulate_spans)["spans"]


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 128,
) -> DataFrame:
    """Render conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation and ``segment`` of ``segment_turns`` turn numbers, so a very long conversation
    does not end up in a single row or task. Concatenating the segments in order gives the full conversation. Each row
    has ``formatted``, ``loss_spans`` (half-open code point offsets of the assistant's texts) and ``n_escaped`` (the
    number of turns whose text was escaped). The job fails if a segment does not parse back to its turns.

    A null text or role is treated as empty. Turns with a null number come last, in the null segment. Ties are ordered
    by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    turn_num = F.col("turn").cast("long")
    turn = F.struct(
        turn_num.alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    keyed_df = turns_df.select(
        "conv_id",
        F.floor(turn_num / segment_turns).alias("segment"),
        turn.alias("turn"),
    )
    segments_df = keyed_df.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )

    def select_role_and_text(turns: Column) -> Column:
        return F.transform(turns, lambda t: F.struct(t["role"], t["text"]))

    def build_validated_result(formatted: Column, parsed: Column) -> Column:
        result = F.struct(
            formatted.alias("formatted"),
            template.loss_spans(parsed).alias("loss_spans"),
            F.size(
                F.filter(parsed, lambda t: t["body_chars"] != F.length(t["text"]))
            ).alias("n_escaped"),
        )
        error = F.raise_error("a conversation does not survive the round trip")
        return F.when(
            select_role_and_text(parsed) == select_role_and_text(F.col("turns")), result
        ).otherwise(error)

    formatted = F.concat_ws("", F.transform("turns", lambda t: template.render(t)))
    result = let(
        formatted,
        lambda text: let(
            template.parse(text), lambda parsed: build_validated_result(text, parsed)
        ),
    )
    return segments_df.select("conv_id", "segment", F.inline(F.array(result)))


def compute_round_trip_digests(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the turns and loss text in ``format_chats`` output.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline. ``loss_sha256`` hashes
    the unescaped text within the loss spans. Hashing requires collecting each conversation into a single row.
    """
    formatted = F.col("formatted")

    def extract_text(span: Column) -> Column:
        return template.unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    lines = F.transform(
        template.parse(formatted),
        lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit("")),
    )
    segment = F.struct(
        F.col("segment").isNull(),
        "segment",
        lines.alias("lines"),
        F.transform("loss_spans", extract_text).alias("loss"),
    )
    chats_df = segments_df.select(
        "conv_id",
        segment.alias("piece"),
        F.length(formatted).alias("chars"),
        "n_escaped",
    )
    chats_df = chats_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces"),
        F.sum("chars").alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )
    all_lines = F.flatten("pieces.lines")
    loss_text = F.concat_ws("", F.flatten("pieces.loss"))
    return chats_df.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", all_lines), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )
