"""Convert chat event logs to training text with a loss mask, and parse that text back into turns.

An event has ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``. It applies to the message at
its turn. If a turn has several messages, an optional ``message_id`` identifies and orders them. ``seq``
orders the events of a message. The event kinds are:

- ``message`` starts a message with the given role and text;
- ``delta`` appends streamed text to it;
- ``edit`` replaces its text;
- ``regenerate`` discards it and starts a new attempt, with the same role unless one is given;
- ``delete`` removes it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    ceil,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pigeonhole.execution import skew_aware_join
from pigeonhole.llm.documents import id_sort_key
from pigeonhole.llm.prefix_sums import with_prefix_sums
from pigeonhole.sources.storage import materialize, scratch_tables

# Listed in tie-break order for events with the same sequence number.
EVENT_KINDS = ("message", "regenerate", "delta", "edit", "delete")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_parts": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_MESSAGE_KEY = ["conv_no", "turn", "message_id"]
_CHARACTERS_PER_BATCH = 4 << 20


def format_conversations(
    events: DataFrame,
    trained_roles: Iterable[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Replay each conversation's events and render the final messages as training text.

    Returns ``conv_id``, ``part``, ``n_parts``, ``n_turns``, ``text`` and ``loss_spans``: the half-open code point
    ranges of the text from ``trained_roles``. Conversations are split into parts of ``turns_per_part`` messages,
    numbered from 0, to spread large ones across tasks. Concatenate the ``n_parts`` parts to get the full text.

    A null text or role is treated as empty, and text is never truncated. Null turns and sequence numbers
    sort last, and events with a null ``conv_id`` form one conversation. Exact duplicates of an event with a
    sequence number are dropped as redeliveries. Other ties are broken by ``EVENT_KINDS``, role and text.
    A second ``message`` event adds another message, and an update to a missing message creates it.
    Null or unknown kinds and extra columns are ignored. Empty input returns an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive.")
    events_with_ids = (
        events
        if "message_id" in events.columns
        else events.withColumn("message_id", lit(""))
    )
    numeric_cols = [col(name).cast("bigint") for name in ("conv_id", "seq")]
    sort_keys = id_sort_key("conv_id").alias("conv_no"), id_sort_key("turn").alias(
        "turn"
    )
    string_cols = [
        make_valid_utf8(col(name).cast("string")).alias(name)
        for name in ("message_id", "kind", "role", "text")
    ]
    event_log = _with_parts(
        events_with_ids.select(*numeric_cols, *sort_keys, *string_cols).fillna(
            "", "message_id"
        ),
        turns_per_part,
    )
    tie_breakers = array_position(lit(list(EVENT_KINDS)), col("kind")), "role", "text"
    sorted_events = event_log.repartition("conv_no", "part").sortWithinPartitions(
        *_MESSAGE_KEY, asc_nulls_last("seq"), *tie_breakers
    )
    trained_role_set = frozenset(trained_roles)
    return sorted_events.mapInArrow(
        lambda batches: _format_parts(batches, trained_role_set),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def _with_parts(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` to each event. Only the message keys of multi-part conversations are ranked."""
    messages = events.select(*_MESSAGE_KEY).distinct()
    conv_key = ["conv_no"]
    with scratch_tables(events.sparkSession) as store:
        long_convs = store(
            messages.groupBy(*conv_key).count().where(col("count") > turns_per_part)
        )
        if long_convs.isEmpty():
            return events.withColumns({"part": lit(0), "n_parts": lit(1)})
        ranked = store(
            with_prefix_sums(
                store(skew_aware_join(messages, long_convs, conv_key, "left_semi")),
                _MESSAGE_KEY,
                rank=lit(1),
            )
        )
        n_parts = ceil(count("*") / turns_per_part).alias("n_parts")
        conv_stats = store(
            ranked.groupBy(*conv_key).agg(F.min("rank").alias("first_rank"), n_parts)
        )
        part = expr(f"(rank - first_rank) div {turns_per_part} AS part")
        parts = materialize(
            skew_aware_join(ranked, conv_stats, conv_key).select(
                *_MESSAGE_KEY, part, "n_parts"
            )
        )
    return skew_aware_join(events, parts, _MESSAGE_KEY, "left").fillna(
        {"part": 0, "n_parts": 1}
    )


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert complete messages ``(conv_id, turn, role, text)`` to one event per row, preserving duplicates."""
    return messages.select(
        "conv_id",
        lit(None).alias("seq"),
        "turn",
        lit("message").alias("kind"),
        "role",
        "text",
    )


def escape(text: str) -> str:
    """Escape special tokens by inserting an extra backslash into every ``<|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into the exact original role and text of each turn."""
    return [
        (_unescape_role(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def _escape_role(role: str) -> str:
    """Escape a role and percent-encode its newlines, since a newline terminates the role header."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


@dataclass
class _Message:
    role: str | None
    chunks: list[str]
    deleted: bool = False


def _replay_events(events: Iterable[dict]) -> list[_Message]:
    """Apply the sorted events for one message key and return the final, non-deleted messages."""
    messages: list[_Message] = []
    previous = None
    for event in events:
        is_duplicate = event == previous and event["seq"] is not None
        previous = event
        kind, text = event["kind"], event["text"] or ""
        if is_duplicate or kind not in EVENT_KINDS:
            continue
        if kind == "message" or not messages:
            messages.append(_Message(event["role"], []))
        if kind == "regenerate":
            messages[-1] = _Message(event["role"] or messages[-1].role, [text])
        elif kind == "edit":
            messages[-1].chunks = [text]
        elif kind == "delete":
            messages[-1].deleted = True
        else:
            messages[-1].chunks.append(text)
    return [message for message in messages if not message.deleted]


def _render(messages: Iterable[_Message], trained_roles: frozenset[str]) -> dict:
    turns, loss_spans, offset = [], [], 0
    for message in messages:
        header = f"{TURN_START}{_escape_role(message.role or '')}\n"
        body = escape("".join(message.chunks))
        if message.role in trained_roles:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        turns.append(f"{header}{body}{TURN_END}\n")
        offset += len(turns[-1])
    return {"n_turns": len(turns), "text": "".join(turns), "loss_spans": loss_spans}


def _format_parts(
    batches: Iterable[pa.RecordBatch], trained_roles: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    events = (event for batch in batches for event in batch.to_pylist())
    parts, n_characters = [], 0
    for (conv_id, part, n_parts), part_events in groupby(
        events, itemgetter("conv_id", "part", "n_parts")
    ):
        events_by_message = groupby(part_events, itemgetter("turn", "message_id"))
        messages = (
            message
            for _, message_events in events_by_message
            for message in _replay_events(message_events)
        )
        parts.append(
            {
                "conv_id": conv_id,
                "part": part,
                "n_parts": n_parts,
                **_render(messages, trained_roles),
            }
        )
        n_characters += len(parts[-1]["text"]) + len(TURN_START)
        if n_characters > _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(parts, _FORMATTED_SCHEMA)
            parts, n_characters = [], 0
    yield pa.RecordBatch.from_pylist(parts, _FORMATTED_SCHEMA)
