"""Render conversations as training text with round-trip validation, using only column expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.frames import with_optimiser_barrier
from fundmill.llm.columns import let, extract_matches, text_or_empty
from fundmill.operators.joins import with_join_hint
from fundmill.scratch import materialise

ESCAPE_LEVELS = (0, 1, 2)

# Larger conversations are processed turn by turn when computing digests, to spread the work across tasks.
MAX_CONVERSATION_BYTES = 1 << 20


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template with the grammar ``(opening role separator text closing)*``.

    Roles and texts must not contain control strings: the three markers, with or without their whitespace,
    and ``reserved``. Content is escaped with numeric character references, so ``</s>`` becomes ``&#60;/s>``.
    """

    opening: str = "<|"
    separator: str = "|>\n"
    closing: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        if any(
            not control or control[0] in "&#;0123456789" for control in self.controls
        ):
            raise ValueError(
                "A control string must be visible and must not begin like a part of an escape."
            )
        if any(control[:-1].startswith(self.markers) for control in self.controls):
            raise ValueError(
                "A marker must not be the beginning of another control string."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings that delimit one turn, in order."""
        return self.opening, self.separator, self.closing

    @property
    def controls(self) -> list[str]:
        """All control strings, longest first."""
        return sorted(
            {*self.markers, *map(str.strip, self.markers), *self.reserved},
            key=lambda s: (-len(s), s),
        )

    @property
    def _escapable(self) -> list[str]:
        return ["&", *sorted({control[0] for control in self.controls})]

    @property
    def _any_control(self) -> str:
        """Regex matching any control string. It starts with a character class to skip ordinary text quickly."""
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        suffixes = "|".join(
            f"(?<={re.escape(control[0])}){re.escape(control[1:])}"
            for control in self.controls
        )
        return f"[{first_chars}](?:{suffixes})"

    def escape(self, content: Column, level: int) -> Column:
        """Escape nothing (level 0), control strings and existing escapes (1), or any character that can start one (2)."""
        conflicts = [*self.controls, *map(_to_char_reference, self._escapable)]
        for character in self._escapable if level else []:
            suffixes = "|".join(
                re.escape(token[1:])
                for token in conflicts
                if token[0] == character and level == 1
            )
            content = F.regexp_replace(
                content,
                f"{re.escape(character)}(?={suffixes})",
                _to_char_reference(character),
            )
        return content

    def unescape(self, content: Column) -> Column:
        """Restore the original content of an escaped role or text."""
        for character in reversed(self._escapable):
            content = F.replace(
                content, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return content

    def render(self, turn: Column) -> Column:
        """Render one turn from a struct of its escaped ``role`` and ``text``."""
        return F.concat(
            F.lit(self.opening),
            turn["role"],
            F.lit(self.separator),
            turn["text"],
            F.lit(self.closing),
        )

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into unescaped ``(role, text)`` turns, or null if it violates the grammar.

        The text is split on leftmost-longest control string matches. These must be the markers in the
        expected order, with no content between turns.
        """

        def parse_turns(controls: Column, contents: Column) -> Column:
            num_turns = (F.size(controls) / 3).cast("int")
            markers_in_order = controls == F.flatten(
                F.array_repeat(F.lit(list(self.markers)), num_turns)
            )
            gaps_are_empty = (
                F.size(
                    F.filter(
                        contents, lambda content, i: (i % 3 == 0) & (content != "")
                    )
                )
                == 0
            )
            turns = F.transform(
                F.array_repeat(F.lit(0), num_turns),
                lambda _, i: _turn_struct(
                    *(
                        self.unescape(F.get(contents, 3 * i + offset))
                        for offset in (1, 2)
                    )
                ),
            )
            return F.when(markers_in_order & gaps_are_empty, turns)

        def split_on_controls(text: Column) -> Column:
            return F.array(
                extract_matches(text, self._any_control),
                F.split(text, self._any_control),
            )

        return let(
            let(rendered, split_on_controls),
            lambda parts: parse_turns(parts[0], parts[1]),
        )

    def settle(self, source: Column) -> Column:
        """Return a turn's ``role`` and ``text`` escaped at the lowest ``level`` that round-trips to ``source``."""

        def try_escape(level: int) -> Column:
            escaped = _turn_struct(
                self.escape(source["role"], level), self.escape(source["text"], level)
            )
            return let(
                escaped.withField("level", F.lit(level)),
                lambda turn: F.when(
                    self.parse(self.render(turn)) == F.array(source), turn
                ),
            )

        return F.coalesce(
            *map(try_escape, ESCAPE_LEVELS),
            F.raise_error("A turn does not survive the chat template."),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return one row per ``conv_id`` with the ``formatted`` text, its ``loss_spans`` and an ``escaped_turns`` count.

    Each turn is escaped at increasing levels until rendering and parsing it reproduces the source;
    turns without conflicts are unchanged. This happens row by row, before the only shuffle. The
    concatenated text is then round-trip validated again, and a mismatch fails the job.
    ``loss_spans`` holds the ``(start, end)`` offsets of every ``trained_role`` text.

    Each conversation becomes a single value, so it must fit in memory. If it may not, set
    ``turns_per_part`` to split conversations by turn number into ``part`` rows, handled in separate tasks.

    Turns are ordered by ``turn`` (nulls last), ``role`` and ``text``, and are not deduplicated.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    group_keys = {"conv_id": F.col("conv_id")}
    if turns_per_part:
        group_keys["part"] = F.floor(F.col("turn") / turns_per_part)
    source = _turn_struct(text_or_empty("role"), text_or_empty("text"))
    escaped_df = turns.select(
        *(key.alias(name) for name, key in group_keys.items()),
        "turn",
        (text_or_empty("role") == trained_role).alias("trained"),
        F.xxhash64(source).alias("digest"),
        with_optimiser_barrier(let(source, template.settle)).alias("escaped"),
    )

    escaped = F.col("escaped")
    sort_keys = (
        F.asc_nulls_last("turn"),
        template.unescape(escaped["role"]),
        template.unescape(escaped["text"]),
    )
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = F.sum(F.length(template.render(escaped))).over(running_window) - len(
        template.closing
    )
    offsets_df = escaped_df.repartition(*group_keys).withColumn("end", end)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", "trained", "digest", "escaped"))
    ).alias("turns")
    grouped_df = offsets_df.groupBy(*group_keys).agg(
        sorted_turns, F.count_if(escaped["level"] > 0).alias("escaped_turns")
    )

    def validate_round_trip(text: Column) -> Column:
        digests_match = F.transform(
            template.parse(text), lambda turn: F.xxhash64(turn)
        ) == F.col("turns.digest")
        return F.when(digests_match, text).otherwise(
            F.raise_error("A conversation does not survive the chat template.")
        )

    def to_loss_span(turn: Column) -> Column:
        return F.struct(
            (turn["end"] - F.length(turn["escaped"]["text"])).alias("start"),
            turn["end"].alias("end"),
        )

    rendered = F.array_join(
        F.transform("turns.escaped", lambda turn: template.render(turn)), ""
    )
    spans = F.transform(F.filter("turns", lambda turn: turn["trained"]), to_loss_span)
    return grouped_df.select(
        *group_keys,
        let(rendered, validate_round_trip).alias("formatted"),
        spans.alias("loss_spans"),
        "escaped_turns",
    )


def extract_masked_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Extract the unescaped text covered by each span of a loss mask.

    Spans are sliced from fixed-width UTF-32 bytes, so seeking to an offset needs no scan. Each is decoded
    with its preceding character so that a leading U+FEFF is not mistaken for a byte order mark.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        length = span["end"] - span["start"]
        decoded = F.decode(
            F.substring(encoded, 4 * span["start"] - 3, 4 * length + 4), "UTF-32"
        )
        return template.unescape(F.substring(decoded, 2, length))

    return let(
        F.encode(formatted, "UTF-32"),
        lambda encoded: F.transform(
            loss_spans, lambda span: extract_span(encoded, span)
        ),
    )


def digest_formatted(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute content counts and SHA-256 digests of formatted conversations from only their text and loss mask."""
    return _compute_digests(_parse_formatted(formatted, template))


def digest_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    whole_bytes: int = MAX_CONVERSATION_BYTES,
) -> DataFrame:
    """Compute :func:`digest_formatted` of :func:`format_conversations`, with support for very large conversations.

    For conversations larger than ``whole_bytes``, each turn is formatted, parsed and masked in the
    task that reads it, regardless of its turn number. Only the parsed content is aggregated, because
    SHA-256 needs its input as a single value. That value must still fit in memory.
    """
    turn_bytes = (
        F.octet_length(text_or_empty("role"))
        + F.octet_length(text_or_empty("text"))
        + sum(map(len, template.markers))
    )
    sizes_df = turns.groupBy(F.col("conv_id").alias("large_id")).agg(
        F.sum(turn_bytes).alias("size")
    )
    large_ids_df = materialise(
        sizes_df.filter(F.col("size") > whole_bytes).select("large_id")
    )
    if large_ids_df.isEmpty():
        return digest_formatted(
            format_conversations(turns, template, trained_role), template
        )
    turns = turns.select("conv_id", "turn", "role", "text")
    large_ids_df = with_join_hint(large_ids_df)
    is_large = F.col("conv_id").eqNullSafe(F.col("large_id"))
    small_digests_df = digest_formatted(
        format_conversations(
            turns.join(large_ids_df, is_large, "anti"), template, trained_role
        ),
        template,
    )
    large_turns_df = _parse_formatted(
        _format_turns(
            turns.join(large_ids_df, is_large, "semi"), template, trained_role
        ),
        template,
    )
    return small_digests_df.unionByName(
        _compute_digests(_merge_parsed_turns(large_turns_df))
    )


def _format_turns(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Format each turn as a single-turn conversation."""
    escape_expr = with_optimiser_barrier(
        let(_turn_struct(text_or_empty("role"), text_or_empty("text")), template.settle)
    )
    escaped = F.col("escaped")
    end = F.length(template.render(escaped)).cast("long") - len(template.closing)
    span = F.struct((end - F.length(escaped["text"])).alias("start"), end.alias("end"))
    return turns.withColumn("escaped", escape_expr).select(
        "conv_id",
        "turn",
        template.render(escaped).alias("formatted"),
        F.array_compact(
            F.array(F.when(text_or_empty("role") == trained_role, span))
        ).alias("loss_spans"),
        (escaped["level"] > 0).cast("long").alias("escaped_turns"),
    )


def _parse_formatted(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    return formatted.select(
        "*",
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_masked_texts(F.col("formatted"), F.col("loss_spans"), template), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _merge_parsed_turns(parsed_df: DataFrame) -> DataFrame:
    """Aggregate individually parsed turns into one row per conversation, in turn order."""
    part = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.col("turns")[0].alias("said"),
        "loss",
    )
    totals = (F.sum(name).alias(name) for name in ("formatted_chars", "escaped_turns"))
    grouped_df = parsed_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"), *totals
    )
    return grouped_df.withColumns(
        {"turns": F.col("parts.said"), "loss": F.array_join("parts.loss", "")}
    )


def _compute_digests(parsed_df: DataFrame) -> DataFrame:
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "escaped_turns",
    )
