"""Reconstruct conversations from event logs and render them as training text with a loss mask.

Uses only DataFrame operations. The log is partitioned by conversation once, then replayed and rendered without
further shuffles. To handle skew, oversized conversations are instead partitioned by message, then by ``seq`` range.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.rows import bind_once, text_or_empty
from demandcast.operators.skew import HotKeys

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

_MESSAGE_KEY = ("conv_id", "message_id")

# Opening and closing turn markers for each standard role.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format, and the roles whose text contributes to the training loss.

    A conversation starts with ``begin``. ``roles`` maps each role to its opening and closing markers. For any other
    role, the first two ``other_role`` markers enclose the role name and the third closes the turn.

    Control strings in message text are escaped by inserting a backslash after the first character. Already escaped
    ones get an additional backslash, which makes escaping reversible and leaves all other text unchanged.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        reserved = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, and no backslash or start of one inside it."
            )
        openers = [
            self.begin,
            self.other_role[0],
            *(opener for opener, _ in self.roles.values()),
        ]
        has_prefix_conflict = any(
            a != b and a.startswith(b) for a in self.controls for b in self.controls
        )
        if has_prefix_conflict or len(set(openers)) < len(openers):
            raise ValueError(
                "Every role needs its own opening marker, and no control string may extend another."
            )

    @property
    def controls(self) -> list[str]:
        """All control strings."""
        return sorted(
            {
                self.begin,
                *self.other_role,
                *(marker for pair in self.roles.values() for marker in pair),
            }
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return F.regexp_replace(text, f"({self._control_starts()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return F.regexp_replace(text, rf"({self._control_starts()})\\", "$1")

    def markers(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing turn markers for ``role``."""
        role_start, role_end, turn_end = map(F.lit, self.other_role)
        openers = [
            F.when(role == name, opener) for name, (opener, _) in self.roles.items()
        ]
        closers = [
            F.when(role == name, closer) for name, (_, closer) in self.roles.items()
        ]
        return F.coalesce(
            *openers, F.concat(role_start, self.escape(role), role_end)
        ), F.coalesce(*closers, turn_end)

    def read_turns(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns with ``role`` and ``text`` fields."""
        role_start, role_end, turn_end = map(re.escape, self.other_role)
        openers = "|".join(
            [
                *(re.escape(opener) for opener, _ in self.roles.values()),
                f"{role_start}.*?{role_end}",
            ]
        )
        closers = "|".join(
            [*(re.escape(closer) for _, closer in self.roles.values()), turn_end]
        )
        pattern = F.lit(f"(?s)({openers})(.*?)(?:{closers})")

        def parse_turn(header: Column, body: Column) -> Column:
            known_roles = [
                F.when(header == opener, name)
                for name, (opener, _) in self.roles.items()
            ]
            custom_role = self.unescape(
                F.regexp_extract(header, f"(?s){role_start}(.*){role_end}", 1)
            )
            return F.struct(
                F.coalesce(*known_roles, custom_role).alias("role"),
                self.unescape(body).alias("text"),
            )

        return F.zip_with(
            *(F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
            parse_turn,
        )

    def _control_starts(self) -> str:
        """Build a regex matching the first character of a control string that is escaped zero or more times."""
        prefixes = sorted({control[0] for control in self.controls})
        suffixes = {
            prefix: [re.escape(text[1:]) for text in self.controls if text[0] == prefix]
            for prefix in prefixes
        }
        return "|".join(
            rf"{re.escape(prefix)}(?=\\*+(?:{'|'.join(suffixes[prefix])}))"
            for prefix in prefixes
        )


def resolve_messages(events: DataFrame) -> DataFrame:
    """Resolve final messages from events with ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``.

    Events are replayed in ``seq`` order: ``message``, ``edit`` and ``regenerate`` replace the message text,
    ``delta`` appends to it, and ``delete`` removes the message until it is replaced again. A message keeps the
    ``seq`` of its first event and its first non-null role. Returns ``conv_id``, ``message_id``, ``seq``, ``role``
    and ``text``; other columns are ignored.

    Events are deduplicated, and those with a null or unknown kind are dropped. A null ``seq`` sorts last.
    Ties are broken by kind (deltas last), then by text. Null texts and roles become empty strings, and a null id
    is treated as a regular key. An empty log produces no messages.
    """
    return _replay_events(_filter_valid_events(events).repartition(*_MESSAGE_KEY))


def render_parts(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    seqs_per_part: int = 4096,
) -> DataFrame:
    """Render the output of :func:`resolve_messages`, one row per conversation and range of ``seqs_per_part``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``. The spans cover the text of each turn
    in ``learned_roles``, excluding markers, as code point offsets (``start``, ``end``) and UTF-8 byte offsets
    (``start_byte``, ``end_byte``). Ties on ``seq`` are broken by role and text. Messages with a null ``seq`` form a
    final part whose ``part`` is null.
    """
    opener, closer = template.markers(text_or_empty("role"))
    turns = messages.select(
        "conv_id",
        F.expr(f"(seq - pmod(seq, {seqs_per_part})) div {seqs_per_part}").alias("part"),
        F.struct("seq", "role", "text").alias("place"),
        text_or_empty("role").isin(*template.learned_roles).alias("is_learned"),
        opener.alias("opener"),
        template.escape(text_or_empty("text")).alias("body"),
        closer.alias("closer"),
    )
    body_spans = F.array(
        _make_span(F.lit(0), F.length("body"), F.lit(0), F.octet_length("body"))
    )
    spans = _shift_spans(
        F.filter(body_spans, lambda _: F.col("is_learned")),
        F.length("opener"),
        F.octet_length("opener"),
    )
    segment_cols = {
        "n_turns": F.lit(1),
        "formatted": F.concat("opener", "body", "closer"),
        "loss_spans": spans,
    }
    return _concatenate(turns.withColumns(segment_cols), ["conv_id", "part"])


def join_parts(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Concatenate the output of :func:`render_parts` into one row per conversation.

    Conversations too large for a single column value should be left in parts.
    """
    conversations = _concatenate(
        parts.withColumn("place", F.struct(F.isnull("part"), "part")), ["conv_id"]
    )
    begin_marker = F.lit(template.begin)
    spans = _shift_spans(
        F.col("loss_spans"), F.length(begin_marker), F.octet_length(begin_marker)
    )
    return conversations.withColumns(
        {"formatted": F.concat(begin_marker, "formatted"), "loss_spans": spans}
    )


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replay an event log and render one row for each conversation with at least one remaining message."""
    valid_events = _filter_valid_events(events).withColumn(
        "conversation", F.xxhash64("conv_id")
    )
    hot_keys = HotKeys.find(valid_events, ["conversation"])
    message_dfs = [
        _replay_events(
            valid_events.filter(~hot_keys.matches)
            .drop("conversation")
            .repartition("conv_id")
        )
    ]
    if hot_keys:
        message_dfs.append(resolve_messages(valid_events.filter(hot_keys.matches)))
    return reduce(
        DataFrame.unionByName,
        (join_parts(render_parts(df, template), template) for df in message_dfs),
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text covered by each span of a loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        span_bytes = F.substring(
            data, span["start_byte"] + 1, span["end_byte"] - span["start_byte"]
        )
        return template.unescape(span_bytes.cast("string"))

    return bind_once(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    valid_events = events.filter(F.col("kind").isin(*KINDS))
    return valid_events.select(
        *_MESSAGE_KEY, "seq", "kind", "role", text_or_empty("text").alias("text")
    )


def _replay_events(events: DataFrame) -> DataFrame:
    is_delta = F.col("kind") == DELTA
    sort_key = F.struct(
        F.isnull("seq").alias("last"),
        "seq",
        is_delta.alias("is_delta"),
        "kind",
        "text",
        "role",
    )
    message_window = Window.partitionBy(*_MESSAGE_KEY)
    annotated_events = events.distinct().select(
        *_MESSAGE_KEY,
        sort_key.alias("event"),
        F.max(F.when(~is_delta, sort_key)).over(message_window).alias("restart"),
        F.min("seq").over(message_window).alias("seq"),
        F.min(F.when(F.col("role").isNotNull(), sort_key.dropFields("text")))
        .over(message_window)["role"]
        .alias("role"),
    )
    active_events = annotated_events.filter(
        f"restart IS NULL OR (event >= restart AND restart.kind != '{DELETE}')"
    )
    text = F.array_join(F.sort_array(F.collect_list("event"))["text"], "")
    return active_events.groupBy(
        *_MESSAGE_KEY, "seq", text_or_empty("role").alias("role")
    ).agg(text.alias("text"))


def _make_span(*offsets: Column) -> Column:
    names = ("start", "end", "start_byte", "end_byte")
    return F.struct(
        *(
            offset.cast("int").alias(name)
            for offset, name in zip(offsets, names, strict=True)
        )
    )


def _shift_spans(spans: Column, n_chars: Column, n_bytes: Column) -> Column:
    return F.transform(
        spans,
        lambda s: _make_span(
            s["start"] + n_chars,
            s["end"] + n_chars,
            s["start_byte"] + n_bytes,
            s["end_byte"] + n_bytes,
        ),
    )


def _concatenate(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate each group's segments in ``place`` order, offsetting spans by the length of the preceding text."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("place", "formatted")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_chars, n_bytes = (
        F.zeroifnull(F.sum(len_fn("formatted")).over(preceding))
        for len_fn in (F.length, F.octet_length)
    )
    with_offsets = segments.withColumns({"chars": n_chars, "size": n_bytes})
    segment = F.struct(
        "place",
        "formatted",
        _shift_spans(F.col("loss_spans"), F.col("chars"), F.col("size")).alias("spans"),
    )
    sorted_segments = F.sort_array(F.collect_list(segment)).alias("all")
    aggregated = with_offsets.groupBy(*keys).agg(
        F.sum("n_turns").alias("n_turns"), sorted_segments
    )
    return aggregated.select(
        *keys,
        "n_turns",
        F.array_join("all.formatted", "").alias("formatted"),
        F.flatten("all.spans").alias("loss_spans"),
    )
