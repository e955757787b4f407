"""Convert a chat service's event log into training text with a loss mask.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of the message it applies to, a
sequence number ``seq``, a ``kind``, and a ``role``, ``text``, ``start`` and ``removed``:

- ``delta`` appends its text, as in a streamed reply;
- ``edit`` replaces ``removed`` code points at offset ``start`` with its text, or replaces the
  whole message if ``start`` is null;
- ``regenerate`` resets the message to its text;
- ``delete`` drops the message, unless it is regenerated later.

The log is partitioned by conversation and sorted, so it can be replayed in one streaming pass.
Conversations are split into sections with a fixed number of turns, so long ones do not cause skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import frames

DELTA, EDIT, REGENERATE, DELETE = KINDS = ("delta", "edit", "regenerate", "delete")
SECTION_TURNS = 256

_PIECE_CHARS = 1 << 20
_ROWS_PER_BATCH = 4096
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class Message(NamedTuple):
    """The final state of a message after all of its events are applied."""

    conv_id: int | None
    section: int | None
    turn: int | None
    message_id: int | None
    role: str
    text: str


class RenderedChunk(NamedTuple):
    """The rendered text of consecutive turns in a conversation."""

    conv_id: int | None
    section: int | None
    piece: int
    loss_spans: list[tuple[int, int]]
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opener``, role, ``separator``, text, ``closer`` and a newline.

    Markers inside a role or text are escaped with a backslash after their first character, and
    backslashes are doubled. This prevents content from injecting a turn and keeps parsing lossless.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"

    def __post_init__(self):
        markers = (self.opener.strip(), self.separator, self.closer.strip())
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("A marker needs two characters, and no backslash")
        if any(marker[0] in marker[1:] for marker in (self.separator, self.closer)):
            raise ValueError(
                "Separator and closer must not repeat their first character"
            )

    def _escape(self, text: str, *extra_markers: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in (self.opener.strip(), self.closer.strip(), *extra_markers):
            if marker in text:
                text = re.sub(
                    f"(?={re.escape(marker)})(.)", r"\1\\", text, flags=re.DOTALL
                )
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Restore an escaped role or text to its original value."""
        return _ESCAPED.sub(r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a turn."""
        prefix = self.opener + self._escape(role, self.separator) + self.separator
        return prefix, self._escape(text), self.closer + "\n"

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered string."""
        pos = 0
        while pos < len(rendered):
            if not rendered.startswith(self.opener, pos):
                raise ValueError(f"No turn starts at position {pos}")
            role_start = pos + len(self.opener)
            role_stop = rendered.index(self.separator, role_start)
            text_start = role_stop + len(self.separator)
            text_stop = rendered.index(self.closer, text_start)
            role = rendered[role_start:role_stop]
            text = rendered[text_start:text_stop]
            yield self.unescape(role), self.unescape(text)
            pos = text_stop + len(self.closer) + 1


def _partition_and_sort_events(events: DataFrame, section_turns: int) -> DataFrame:
    section = F.floor(F.col("turn") / section_turns).alias("section")
    event_cols = ("seq", "kind", "role", "text", "start", "removed")
    valid_events = events.where(F.col("kind").isin(*KINDS))
    valid_events = valid_events.select(
        "conv_id", section, "turn", "message_id", *event_cols
    )
    sort_cols = [F.asc_nulls_last(name) for name in valid_events.columns]
    return valid_events.repartition("conv_id", "section").sortWithinPartitions(
        *sort_cols
    )


def _replay_events(batches: frames.Batches) -> Iterator[Message]:
    distinct_events = (event for event, _ in groupby(frames.iter_rows(batches)))
    for message_key, events in groupby(distinct_events, itemgetter(0, 1, 2, 3)):
        last_role, parts, deleted = "", [], False
        for *_, kind, role, text, start, removed in events:
            last_role = last_role if role is None else role
            text = text or ""
            if kind == DELTA:
                parts.append(text)
            elif kind == EDIT and start is not None:
                current_text = "".join(parts)
                start = max(start, 0)
                parts = [
                    current_text[:start],
                    text,
                    current_text[start + max(removed or 0, 0) :],
                ]
            elif kind == EDIT:
                parts = [text]
            else:
                parts, deleted = [text], kind == DELETE
        if not deleted:
            yield Message(*message_key, last_role, "".join(parts))


def _render_messages(
    messages: Iterable[Message], template: ChatTemplate, loss_roles: Sequence[str]
) -> Iterator[RenderedChunk]:
    for section_key, turns in groupby(messages, itemgetter(0, 1)):
        piece, parts, spans, offset = 0, [], [], 0
        for turn in turns:
            if offset >= _PIECE_CHARS:
                yield RenderedChunk(*section_key, piece, spans, "".join(parts))
                piece, parts, spans, offset = piece + 1, [], [], 0
            prefix, body, suffix = template.render(turn.role, turn.text)
            if turn.role in loss_roles:
                spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
            parts += prefix, body, suffix
            offset += len(prefix) + len(body) + len(suffix)
        yield RenderedChunk(*section_key, piece, spans, "".join(parts))


def _batch_rows(rows: Iterable[Message | RenderedChunk]) -> Iterator[frames.Columns]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row.text)
        if size > frames.BATCH_BYTES or len(buffer) == _ROWS_PER_BATCH:
            yield dict(zip(row._fields, zip(*buffer)))
            buffer, size = [], 0
    if buffer:
        yield dict(zip(buffer[0]._fields, zip(*buffer)))


def get_final_messages(
    events: DataFrame, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Replay the log into rows of ``conv_id``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events are applied in ``seq`` order regardless of arrival order, with ties broken by content.
    Duplicate events are applied once, and events with a null or unknown kind are dropped. The last
    non-null role is used; a null text or missing role becomes an empty string. A null id, turn or
    sequence number is treated as a distinct value and sorts last. Other columns are ignored.
    """
    schema = "conv_id long, turn long, message_id long, role string, text string"
    sorted_df = _partition_and_sort_events(events, section_turns)
    return frames.map_partitions(
        sorted_df, lambda batches: _batch_rows(_replay_events(batches)), schema
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Render each conversation's messages (see :func:`get_final_messages`) by turn and message id.

    Returns ``conv_id``, ``section``, ``piece``, the rendered ``text`` and its ``loss_spans``: the
    code point ranges ``[start, stop)`` containing text from one of the ``loss_roles``. Most
    conversations fit in one row. Those over ``section_turns`` turns or a million characters are
    split into multiple rows at turn boundaries, to be ordered by section (nulls last) and piece.
    """
    return frames.map_partitions(
        _partition_and_sort_events(events, section_turns),
        lambda batches: _batch_rows(
            _render_messages(_replay_events(batches), template, loss_roles)
        ),
        "conv_id long, section long, piece long, text string, "
        "loss_spans array<struct<start: long, stop: long>>",
    )
