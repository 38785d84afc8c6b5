"""Render conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfold.llm.batches import (
    SLICE_BYTES,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from reelfold.llm.frames import sanitize_text
from reelfold.llm.template_compiler import Fragment, MessageWindow, Template
from reelfold.operators.merging import union_all
from reelfold.operators.ranking import SortOrder, number_rows
from reelfold.operators.skew import skew_join
from reelfold.workspace import materialize

PART_CHARS = 1 << 20
TURNS_PER_CHUNK = 2048
_DIGESTS_PER_BATCH = 10_000

SPECIAL_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[/ROLE]")
INSTRUCT_TEMPLATE = """
{{- bos_token }}
{%- for message in messages %}
    {%- set content = message.content | escape %}
    {%- if message.role == 'user' %}
        {{- '[INST]' + content + '[/INST]' }}
    {%- elif message.role == 'assistant' -%}
        [REPLY]{% generation %}{{ content }}{% endgeneration %}{{ eos_token }}
    {%- else %}
        {{- '[ROLE]' + message.role | escape + '[/ROLE]' + content + eos_token }}
    {%- endif %}
{%- endfor %}
{%- if add_generation_prompt %}[REPLY]{% endif -%}
"""
_INSTRUCT_TURN = re.compile(
    r"\[INST\](.*?)\[/INST\]|\[REPLY\](.*?)</s>|\[ROLE\](.*?)\[/ROLE\](.*?)</s>",
    re.DOTALL,
)

_PARTS_SCHEMA = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>, last boolean"
_CHECKSUMS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


class Escaper:
    """Reversibly escapes special tokens by inserting a backslash after their first character and doubling backslashes."""

    def __init__(self, special_tokens: Sequence[str]):
        prefix_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        self._needs_backslash = re.compile("|".join([r"\\", *prefix_patterns]))

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


def build_instruct_template(add_generation_prompt: bool = False) -> Template:
    """Return the built-in template, which delimits every turn, escapes special tokens and applies loss to replies only."""
    constants = {
        "bos_token": "<s>",
        "eos_token": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return Template(
        INSTRUCT_TEMPLATE, constants, {"escape": Escaper(SPECIAL_TOKENS).escape}
    )


def parse_instruct_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and original text of each turn rendered with ``build_instruct_template``."""
    for turn in _INSTRUCT_TURN.finditer(text):
        role = {1: "user", 2: "assistant"}.get(turn.lastindex, turn[3])
        yield Escaper.unescape(role), Escaper.unescape(turn[turn.lastindex])


def format_conversations(
    turns: DataFrame,
    template: Template,
    part_chars: int = PART_CHARS,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as ``conv_id, part, text, loss_spans, last``.

    Loss spans mark the template's generation blocks, as code point offsets within the part. A conversation is a single
    part 0 unless it exceeds ``part_chars`` or ``stretch_turns``; it is then split at turn boundaries into parts with
    increasing numbers, the final one flagged ``last``. If ``template.streams`` is true, conversations need not fit in
    memory, and chunks of long ones are distributed across tasks. Other templates need a whole conversation at once.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text. Rows
    are not deduplicated. Rows with a null ``conv_id`` form one conversation. Empty input produces empty output.
    """
    df = turns.select(
        F.col("conv_id").cast("bigint"), "turn", sanitize_text("role"), sanitize_text()
    )
    sort_order = [F.asc_nulls_last("turn"), "role", "text"]
    df = (
        _chunk_turns(df, sort_order, stretch_turns)
        if template.streams
        else df.withColumn("start", F.lit(0))
    )
    sorted_df = df.repartition("conv_id", "start").sortWithinPartitions(
        "conv_id", "start", *sort_order
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PARTS_SCHEMA))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_size = [], 0
        for (conv_id, chunk), chunk_rows in groupby(
            _iter_records(batches), _get_chunk_key
        ):
            fragments = template.fragments(
                ({"role": row["role"], "content": row["text"]} for row in chunk_rows),
                chunk,
            )
            for part, (text, spans, is_chunk_end) in enumerate(
                _iter_parts(fragments, part_chars), chunk.start
            ):
                is_last = is_chunk_end and chunk.following is None
                pending.append(
                    {
                        "conv_id": conv_id,
                        "part": part,
                        "text": text,
                        "loss_spans": spans,
                        "last": is_last,
                    }
                )
                pending_size += len(text) + 1
                if pending_size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                    pending, pending_size = [], 0
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return map_batches(sorted_df.drop("turn"), render_partition, _PARTS_SCHEMA)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute checksums of text rendered with ``build_instruct_template``, for validation against the source rows.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. A turn is hashed as its role
    and its text, each followed by a line feed; the loss columns cover the unescaped text within the loss spans.

    Single-part conversations are hashed before the shuffle. SHA-256 is sequential, so the parts of a multi-part
    conversation are shuffled to one task and hashed incrementally.
    """
    output_ddl = f"conv_id bigint, {_CHECKSUMS_SCHEMA}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def digest_single_parts(
        texts: pa.Array, spans: pa.Array, is_single_part: pa.Array
    ) -> list[pa.Array]:
        parts = pa.record_batch(
            {"text": texts, "loss_spans": spans, "whole": is_single_part}
        ).to_pylist()
        return [
            pa.array(
                [
                    _compute_checksums([part]) if part["whole"] else None
                    for part in parts
                ],
                pa.struct([*arrow_schema][1:]),
            )
        ]

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for (conv_id, precomputed), parts in groupby(
            _iter_records(batches), itemgetter("conv_id", "known")
        ):
            pending.append(
                {
                    "conv_id": conv_id,
                    **(
                        precomputed
                        or dict(zip(arrow_schema.names[1:], _compute_checksums(parts)))
                    ),
                }
            )
            if len(pending) == _DIGESTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending = []
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    parts = formatted.selectExpr(
        "conv_id", "part", "text", "loss_spans", "part = 0 AND last AS whole"
    )
    parts = with_computed_columns(
        parts,
        ["text", "loss_spans", "whole"],
        digest_single_parts,
        f"known struct<{_CHECKSUMS_SCHEMA}>",
    )
    shuffle_input = parts.withColumn("text", F.expr("if(whole, '', text)"))
    return map_batches(
        shuffle_input.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        finalize_digests,
        output_ddl,
    )


def _chunk_turns(turns: DataFrame, sort_order: SortOrder, chunk_size: int) -> DataFrame:
    """Add each turn's chunk offset (``start``) and, for long conversations, the messages just before and after the chunk."""
    keyed = turns.withColumn("key", F.struct("conv_id"))
    long_conv_keys = materialize(
        keyed.groupBy("key").count().where(f"count > {chunk_size}").select("key")
    )
    if long_conv_keys.isEmpty():
        return turns.withColumn("start", F.lit(0))
    numbered = number_rows(
        skew_join(keyed, long_conv_keys, "key", "left_semi"), ["key"], sort_order
    )
    numbered = numbered.withColumn(
        "start", F.expr(f"(position - 1) DIV {chunk_size} * {chunk_size}")
    )
    chunked = numbered
    message_sql = "struct(role, text AS content)"
    for name, position, shift in (
        ("previous", chunk_size, chunk_size),
        ("following", 1, -chunk_size),
    ):
        neighbours = numbered.where(f"position = start + {position}")
        neighbours = neighbours.selectExpr(
            "key", f"start + {shift} AS start", f"{message_sql} AS `{name}`"
        )
        chunked = chunked.join(neighbours, ["key", "start"], "left")
    unchunked = skew_join(keyed, long_conv_keys, "key", "left_anti").withColumn(
        "start", F.lit(0)
    )
    return union_all([unchunked, chunked]).drop("key", "position")


def _get_chunk_key(row: dict) -> tuple[int | None, MessageWindow]:
    return row["conv_id"], MessageWindow(
        row["start"], row.get("previous"), row.get("following")
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches, "text"):
        yield from batch.to_pylist()


def _iter_parts(
    fragments: Iterable[Fragment], part_chars: int
) -> Iterator[tuple[str, list[tuple[int, int]], bool]]:
    texts, spans, length = [], [], 0
    for text, is_generated in fragments:
        if text is not None:
            texts.append(text)
            length += len(text)
            if is_generated:
                spans.append((length - len(text), length))
        elif length >= part_chars:
            yield "".join(texts), spans, False
            texts, spans, length = [], [], 0
    yield "".join(texts), spans, True


def _compute_checksums(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_instruct_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = Escaper.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
