"""Format conversations for training, with a loss mask and injection-safe turn markers."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.errors import SettingsError
from tillbook.llm.frames import attach
from tillbook.llm.template_compiler import Template, as_text
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.ordering import with_global_row_numbers
from tillbook.operators.stacking import union_by_name

CHATML_TEMPLATE = """\
{%- for message in messages -%}
    {{ turn_start ~ message.role | escape_line ~ '\\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.text | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.text | escape }}
    {%- endif -%}
    {{ turn_end ~ '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\\n' }}{% endif -%}
"""

# Conversations are rendered in parts of at most this many turns to bound memory per task.
TURNS_PER_PART = 4096

_ROWS_PER_BATCH = 256
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FORMATTED_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start long, end long>>"
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ESCAPE_PATTERN = re.compile(r"\\([\\n-])")
_UNESCAPE_MAP = {"\\": "\\", "n": "\n", "-": ""}


@dataclass(frozen=True)
class ChatFormat:
    """A chat template with its control tokens and additional template constants.

    The template context contains `messages` (role, text), the `part` number, both turn markers,
    and the filters `escape` and `escape_line`.
    """

    template: str = CHATML_TEMPLATE
    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if any(
            len(token) < 2 or "\\" in token or token[0] in _UNESCAPE_MAP
            for token in self.controls
        ):
            raise SettingsError(
                "A control string needs 2 characters, no \\ and no leading - or n"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.other_controls)

    def compile(self) -> Template:
        markers = {"turn_start": self.turn_start, "turn_end": self.turn_end}
        constants = {"add_generation_prompt": False, **markers, **self.constants}
        filters = {
            "escape": self.escape,
            "escape_line": lambda value: self.escape(value).replace("\n", "\\n"),
        }
        return Template(self.template, ["messages", "part"], constants, filters)

    def escape(self, value: Any) -> str:
        r"""Double each backslash and insert \- after the first character of each control token."""
        text = as_text(value).replace("\\", "\\\\")
        for token in self.controls:
            while token in text:
                text = text.replace(token, f"{token[0]}\\-{token[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPE_MAP[match[1]], text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield (role, text) for each complete turn. The role must follow the start marker."""
        for segment in formatted.split(self.turn_start)[1:]:
            turn, is_complete, _ = segment.partition(self.turn_end)
            if is_complete:
                role, _, text = turn.partition("\n")
                yield self.unescape(role), self.unescape(text)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render `turns` (conv_id, turn, role, text) as conv_id, part, text and loss_spans.

    Spans are zero-based, end-exclusive code point offsets. Conversations with more than
    `turns_per_part` rows are split into multiple parts. A null role or text is treated as empty,
    and rows with a null id form one conversation. Turns are sorted by turn number (nulls last),
    role and text. Duplicate rows are all rendered, and other columns are ignored.
    """
    return _render_messages(
        union_by_name(_split_conversations(turns, turns_per_part)), chat_format
    )


def audit_formatting(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format `turns`, parse the output back, and compute checksums for each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (of the unescaped text in the loss spans) and formatted_chars. Only
    multi-part conversations are shuffled again; their parts are hashed incrementally.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in _slice_batches(batches) for row in batch.to_pylist())
        conversations = groupby(parts, itemgetter("conv_id"))
        rows = (
            _compute_digests(conv_id, group, chat_format)
            for conv_id, group in conversations
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), _DIGEST_SCHEMA)

    single_part, *multi_part = (
        _render_messages(df, chat_format)
        for df in _split_conversations(turns, turns_per_part)
    )
    multi_part = [
        df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
        for df in multi_part
    ]
    return union_by_name(
        df.mapInArrow(digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
        for df in [single_part, *multi_part]
    )


def _split_conversations(turns: DataFrame, turns_per_part: int) -> Iterator[DataFrame]:
    """Yield (conv_id, part, message) for single-part conversations, then any multi-part ones."""
    messages = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "struct(turn IS NULL AS unnumbered, turn,"
        " coalesce(string(role), '') AS role, coalesce(string(text), '') AS text) AS message",
    )
    long_convs = materialize_for_join(
        messages.groupBy("conv_id").count().where(f"count > {turns_per_part}")
    )
    join_keys = {"conv_id": F.col("conv_id")}
    flagged_df = attach(messages, long_convs, "long", join_keys)
    yield flagged_df.where("long IS NULL").selectExpr(
        "conv_id", "0L AS part", "message"
    )
    if long_convs.isEmpty():
        return

    # Add a unique tiebreaker so that even duplicate rows can be ranked across multiple tasks.
    long_df = flagged_df.where("long IS NOT NULL").withColumn(
        "ticket", F.monotonically_increasing_id()
    )
    ranked_df = with_global_row_numbers(
        long_df, {"place": ["conv_id", "message", "ticket"]}, "long"
    )
    offsets = materialize_for_join(
        ranked_df.groupBy("conv_id").agg(F.min("place").alias("place"))
    )
    part_expr = f"(place - start.place) DIV {turns_per_part} AS part"
    yield attach(ranked_df, offsets, "start", join_keys).selectExpr(
        "conv_id", part_expr, "message"
    )


def _render_messages(messages: DataFrame, chat_format: ChatFormat) -> DataFrame:
    template = chat_format.compile()

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            results = [
                template.render(**row)
                for row in batch.drop_columns("conv_id").to_pylist()
            ]
            yield (
                batch.drop_columns("messages")
                .append_column(
                    "text", pa.array([result.text for result in results], pa.string())
                )
                .append_column(
                    "loss_spans",
                    pa.array([result.spans for result in results], _SPANS_TYPE),
                )
            )

    sorted_messages = F.sort_array(F.collect_list("message")).alias("messages")
    parts = messages.groupBy("conv_id", "part").agg(sorted_messages)
    return parts.mapInArrow(render_batches, _FORMATTED_SCHEMA)


def _compute_digests(
    conv_id: int | None, parts: Iterator[dict], chat_format: ChatFormat
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in chat_format.read_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = chat_format.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)
