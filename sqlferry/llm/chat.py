"""Conversation formatting for fine-tuning, with round-trip validation of the formatted text."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.chat_template import ChatTemplate, Turn
from sqlferry.llm.frames import Batches, keep, map_batches, iter_rows, text_column
from sqlferry.llm.texts import SPANS_TYPE

_SUMMARY_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 4096,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as one text per conversation, validated by parsing it back.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``, the code point offsets of the turn texts belonging to
    ``loss_roles``. A conversation with more than ``max_turns`` rows is distributed across tasks by ``turn`` range and
    split into well-formed parts of at most ``max_turns`` turns. Sort by ``part`` to restore the turn order.

    Rows are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are preserved. A null role or text
    is treated as an empty string, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    template = template or ChatTemplate()

    def render(batches: Batches) -> Iterator[tuple]:
        for (conv_id, section), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            for part, chunk in zip(count(section << 32), _iter_chunks(rows, max_turns)):
                text, turns, spans = template.format(
                    [Turn(role, text) for _, _, role, text in chunk]
                )
                yield conv_id, part, text, [
                    span for turn, span in zip(turns, spans) if turn.role in loss_roles
                ]

    id_columns = [F.col(name).cast("bigint") for name in ("conv_id", "turn")]
    turns_df = _with_sections(
        turns_df.select(*id_columns, text_column("role"), text_column()), max_turns
    )
    sorted_df = turns_df.repartition("conv_id", "section")
    sorted_df = sorted_df.sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
    )
    schema = f"conv_id bigint, part bigint, text string, loss_spans {SPANS_TYPE}"
    return map_batches(
        sorted_df.select("conv_id", "section", "role", "text"),
        schema,
        lambda batches: _to_column_batches(render(batches)),
    )


def summarize_formatted(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and checksum each conversation to audit it against its source.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline. ``loss_sha256`` and ``loss_chars``
    cover the unescaped text under the loss mask. Conversation parts are streamed one at a time.
    """
    template = template or ChatTemplate()

    def summarize(batches: Batches) -> Iterator[tuple]:
        for conv_id, parts in groupby(iter_rows(batches), itemgetter(0)):
            turns_digest = hashlib.sha256()
            loss_digest = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, loss_spans in parts:
                if not (transcript := template.parse(text)):
                    raise ValueError(
                        f"Conversation {conv_id} does not follow the template"
                    )
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["stop"]])
                    for span in loss_spans
                )
                turns_digest.update(
                    "".join(
                        f"{turn.role}\n{turn.text}\n" for turn in transcript.turns
                    ).encode()
                )
                loss_digest.update(loss_text.encode())
                n_turns += len(transcript.turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    sorted_df = sorted_df.select("conv_id", "text", "loss_spans")
    return map_batches(
        sorted_df,
        _SUMMARY_SCHEMA,
        lambda batches: _to_column_batches(summarize(batches)),
    )


def _with_sections(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``section``: an equal-width bucket of ``turn`` for conversations longer than ``max_turns``, otherwise 0."""
    stats_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.ceil(F.count("*") / max_turns).alias("sections"),
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
    )
    joined_df = turns_df.join(
        keep(stats_df.filter("sections > 1")),
        F.col("conv_id").eqNullSafe(F.col("long_id")),
        "left",
    )
    section = F.coalesce(
        F.width_bucket("turn", "first", "last", "sections"),
        F.col("sections") + 2,
        F.lit(0),
    )
    return joined_df.select(*turns_df.columns, section.alias("section"))


def _iter_chunks(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    while chunk := list(islice(rows, size)):
        yield chunk


def _to_column_batches(rows: Iterator[tuple]) -> Iterable[list]:
    return (list(zip(*chunk)) for chunk in _iter_chunks(rows, 64))
