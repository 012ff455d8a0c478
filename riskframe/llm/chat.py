"""Format conversations as training text with round-trip validation.

Each conversation is rendered, parsed and compared with its source. Turns that fail the round trip are
retried at the next escape level until all of them pass. Text that needs no escaping is left unchanged.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.runtime import ship_package

# Long conversations are partitioned into segments by turn number, and each segment is split into pieces.
TURNS_PER_SEGMENT = 1_024
MAX_PIECE_CHARS = 2**20

Turn = tuple[str, str]


class ChatParseError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opener role separator text closer`` followed by a newline.

    The ``escape`` character escapes itself and the first character of any marker. Before any other
    character it is treated as a literal. An unescaped opener inside a turn is a parse error.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"
    escape: str = "\\"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        markers = self.opener, self.separator, self.closer
        has_prefix_conflict = sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers)
        if (
            has_prefix_conflict
            or len(self.escape) != 1
            or self.escape in "".join(markers)
        ):
            raise ValueError(
                "No marker may begin another one or hold the escape, which is one character."
            )

    @cached_property
    def _escapable(self) -> str:
        return f"[{re.escape(self.escape + self.opener[0] + self.separator[0] + self.closer[0])}]"

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(f"{re.escape(self.escape)}({self._escapable})")

    @cached_property
    def _markers(self) -> list[str]:
        """Regex patterns for the markers reserved in the role field and the text field, respectively."""
        markers_by_field = (self.opener, self.closer, self.separator), (
            self.opener,
            self.closer,
        )
        return ["|".join(map(re.escape, markers)) for markers in markers_by_field]

    @cached_property
    def _scanners(self) -> list[re.Pattern]:
        return [
            re.compile(f"{self._escaped.pattern}|{pattern}")
            for pattern in self._markers
        ]

    @cached_property
    def _levels(self) -> list[list[re.Pattern]]:
        """Role and text patterns that match where to insert an escape character at each escape level.

        Level 1 escapes markers, level 2 also escapes the escape character, and level 3 escapes every
        character that could start either.
        """
        marker_or_escape_patterns = [
            f"{pattern}|{re.escape(self.escape)}" for pattern in self._markers
        ]
        levels = self._markers, marker_or_escape_patterns, [self._escapable] * 2
        return [[re.compile(f"(?={pattern})") for pattern in level] for level in levels]

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def parse(self, text: str) -> tuple[list[Turn], list[tuple[int, int]]]:
        """Parse in one left-to-right pass, returning the turns and the (start, end) span of each turn's text."""
        turns, spans, pos = [], [], 0
        while pos < len(text):
            pos, fields = _consume_marker(text, pos, self.opener), []
            for scanner, marker in zip(
                self._scanners, (self.separator, self.closer + "\n")
            ):
                end = next(
                    (
                        match.start()
                        for match in scanner.finditer(text, pos)
                        if not match[1]
                    ),
                    len(text),
                )
                fields.append(self.unescape(text[pos:end]))
                span, pos = (pos, end), _consume_marker(text, end, marker)
            turns.append(tuple(fields))
            spans.append(span)
        return turns, spans

    def _render(self, turn: Turn, escape_level: int) -> str:
        role, text = turn
        if escape_level:
            role_pattern, text_pattern = self._levels[escape_level - 1]
            role = self.escape.join(role_pattern.split(role))
            text = self.escape.join(text_pattern.split(text))
        return f"{self.opener}{role}{self.separator}{text}{self.closer}\n"

    def _recovered(
        self, text: str, expected_turns: list[Turn]
    ) -> list[tuple[int, int]] | None:
        try:
            parsed_turns, spans = self.parse(text)
        except ChatParseError:
            return None
        return spans if parsed_turns == expected_turns else None

    def format(self, turns: list[Turn]) -> tuple[str, list[tuple[int, int]], int]:
        """Return the formatted text, the loss mask spans and the number of escaped turns."""
        escape_levels = [0] * len(turns)
        for _ in range(len(self._levels) + 1):
            rendered = list(map(self._render, turns, escape_levels))
            if (spans := self._recovered(text := "".join(rendered), turns)) is not None:
                loss_spans = [
                    span
                    for (role, _), span in zip(turns, spans)
                    if role in self.trained_roles
                ]
                return text, loss_spans, sum(map(bool, escape_levels))
            for index, turn in enumerate(turns):
                escape_levels[index] += self._recovered(rendered[index], [turn]) is None
        raise ChatParseError("The template cannot represent this conversation.")


def _consume_marker(text: str, pos: int, marker: str) -> int:
    if not text.startswith(marker, pos):
        raise ChatParseError(f"Expected {marker!r} at character {pos}.")
    return pos + len(marker)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _batch_by_chars(sized_items: Iterable[tuple[tuple, int]]) -> Iterator[list[tuple]]:
    """Batch the items of ``(item, n_chars)`` pairs into lists of about ``MAX_PIECE_CHARS`` characters."""
    batch, batch_chars = [], 0
    for item, n_chars in sized_items:
        batch.append(item)
        batch_chars += n_chars + 32
        if batch_chars >= MAX_PIECE_CHARS:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _map_rows(df: DataFrame, transform_rows: Callable, schema_ddl: str) -> DataFrame:
    """Stream each partition's rows through ``transform_rows``, which yields ``(row, n_chars)`` pairs."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_chars(transform_rows(_rows(batches))):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(process_partition, schema)


def format_conversations(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` as ``conv_id, segment, piece, formatted, loss_spans, n_escaped``.

    Most conversations produce one row. Very large ones are split at turn boundaries into several rows,
    to be concatenated in ``segment`` and ``piece`` order. ``loss_spans`` holds the code point ranges of
    ``formatted`` that contain text from the trained roles.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by role
    and text. Duplicate rows are kept, and rows with a null ``conv_id`` form a single conversation.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int]]:
        for key, segment_rows in groupby(rows, itemgetter(0, 1)):
            sized_turns = (
                ((role, text), len(role) + len(text)) for *_, role, text in segment_rows
            )
            for piece_index, turns in enumerate(_batch_by_chars(sized_turns)):
                text, spans, n_escaped = template.format(turns)
                yield (*key, piece_index, text, spans, n_escaped), len(text)

    turns_df = conversations_df.select(
        col("conv_id").cast("long"),
        coalesce(expr(f"turn div {TURNS_PER_SEGMENT}"), lit(2**63 - 1)).alias(
            "segment"
        ),
        "turn",
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    sorted_df = turns_df.repartition("conv_id", "segment").sortWithinPartitions(
        *turns_df.columns
    )
    output_schema = """conv_id long, segment long, piece long, formatted string,
        loss_spans array<struct<start: int, end: int>>, n_escaped long"""
    return _map_rows(sorted_df, render_partition, output_schema)


def audit_formatted_conversations(
    pieces_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row of counts and checksums per conversation, using only its formatted text and loss mask.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans. SHA-256 is
    sequential, so all pieces of a conversation are streamed in order through a single task.
    """

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int]]:
        for conv_id, piece_rows in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            for _, formatted, spans in piece_rows:
                parsed_turns, _ = template.parse(formatted)
                loss_text = "".join(
                    template.unescape(formatted[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in parsed_turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed_turns)
                loss_chars += len(loss_text)
                n_chars += len(formatted)
            yield (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                n_chars,
            ), 128

    sorted_df = pieces_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "piece"
    )
    output_schema = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long"""
    return _map_rows(
        sorted_df.select("conv_id", "formatted", "loss_spans"),
        audit_partition,
        output_schema,
    )
