"""Detect and redact personally identifiable information (PII).

Regular expressions find candidate spans, validators such as checksums confirm them, and surrounding context words
raise or lower the confidence score. Every pattern runs in time linear in the text length. Rows are processed
independently, so no shuffle is needed.
"""

from __future__ import annotations

import ipaddress
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.rows import column

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.25

# Context words suggesting that a number identifies an object rather than a person.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit invoice isbn order part release serial sku tracking version".split()
)

_WORD = regex.compile(r"\p{L}+")


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def passes_luhn(text: str) -> bool:
    """Return whether the digits in ``text`` pass the Luhn checksum."""
    return (
        sum(
            sum(divmod(digit * weight, 10))
            for digit, weight in zip(_digits(text)[::-1], cycle((1, 2)))
        )
        % 10
        == 0
    )


def passes_mod_97(text: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    iban = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_card(text: str) -> bool:
    return 14 <= len(_digits(text)) <= 19 and passes_luhn(text)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (raw.lstrip("0") for raw in text.split("."))
    )


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


def _is_routing_number(text: str) -> bool:
    return (
        sum(digit * weight for digit, weight in zip(_digits(text), cycle((3, 7, 1))))
        % 10
        == 0
    )


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_high_entropy(text: str) -> bool:
    bits_per_character = -sum(
        count / len(text) * log2(count / len(text)) for count in Counter(text).values()
    )
    return bits_per_character >= 3 and 2 <= len(_digits(text)) < len(text)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one ``kind`` of PII.

    ``pattern`` finds leftmost, non-overlapping candidates, and ``is_valid`` validates each one. A valid match has
    a base ``score``, which is boosted near any of the ``context`` words. ``hint`` is a simpler prefilter pattern
    that lets most texts skip the full search. It must not use lookaround and must match every text that contains a
    valid match. If ``drops_groups`` is set, an invalid match is retried with trailing space-separated groups removed.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: str = ""
    is_valid: Callable[[str], bool] = bool
    drops_groups: bool = False


# These formats are distinctive enough that negative context never lowers their score below the default threshold.
CONTEXT_FREE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        "@",
        0.9,
        "contact email mail write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\d\.\d+\.\d",
        0.8,
        "address host ip server",
        _is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        r"(\d[ -]?){14}",
        0.8,
        "card credit debit mastercard visa",
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+\d",
        0.8,
        "call fax mobile phone tel",
        _is_phone,
    ),
)

# Recognizers with a base score below 0.5 need a supporting context word to report a match.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b",
        r"[A-Z]{2}\d\d",
        0.8,
        "account bank iban transfer",
        passes_mod_97,
        drops_groups=True,
    ),
    # Matches short card numbers and those adjacent to other digits, such as an expiry date.
    Recognizer(
        "issuer_card",
        r"\b[3-6](?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})\b",
        r"(\d[ -]?){13}",
        0.55,
        "card credit debit expires mastercard visa",
        passes_luhn,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        r"[[:xdigit:]]{4}:[[:xdigit:]]*:",
        0.6,
        "address host ip ipv server",
        _is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"\d-\d\d-\d",
        0.5,
        "security social ssn taxpayer",
        _is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        r"\d{3}[ .-]\d{4}",
        0.4,
        "call cell fax mobile phone tel telephone",
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        r"\d{9}",
        0.3,
        "aba bank routing",
        _is_routing_number,
    ),
    Recognizer(
        "secret",
        r"[A-Za-z0-9_-]{20,}",
        r"\d[A-Za-z_-]|[A-Za-z_-]\d",
        0.3,
        "apikey bearer key password secret token",
        _is_high_entropy,
    ),
)


@dataclass(frozen=True)
class PersonalDataOptions:
    """The recognizers to run and the minimum score required to report a span."""

    recognizers: tuple[Recognizer, ...] = (
        CONTEXT_FREE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS
    )
    threshold: float = 0.5


Span = tuple[str, int, int, float]


def find_personal_data(
    docs: DataFrame,
    options: PersonalDataOptions = PersonalDataOptions(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII span.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by recognizer order. Spans
    of different kinds may overlap, but a nested span is reported only if its kind is in
    ``CONTEXT_FREE_RECOGNIZERS``. Null and empty texts have no spans, long texts are never truncated, and duplicate
    rows get identical results.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
                "score": pa.float64(),
            }
        )
        return pa.array(_detect_spans(texts, options), pa.list_(span_type))

    return docs.withColumn(
        "personal_data", find_spans(F.make_valid_utf8(column(text_col)))
    )


def redact_personal_data(
    docs: DataFrame,
    options: PersonalDataOptions = PersonalDataOptions(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, merging overlaps and preserving nulls."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        detections = zip(texts.to_pylist(), _detect_spans(texts, options))
        return pa.array(
            [
                _redact_spans(text, spans) if spans else text
                for text, spans in detections
            ],
            texts.type,
        )

    return docs.withColumn(text_col, redact(F.make_valid_utf8(column(text_col))))


def _find_candidate_rows(texts: pa.Array, hint: str) -> np.ndarray:
    return pc.indices_nonzero(pc.match_substring_regex(texts, hint)).to_numpy()


def _detect_spans(texts: pa.Array, options: PersonalDataOptions) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    row_indices = _find_candidate_rows(
        texts, "|".join(recognizer.hint for recognizer in options.recognizers)
    )
    candidates = texts.take(row_indices)
    for recognizer in options.recognizers:
        for candidate_idx in _find_candidate_rows(candidates, recognizer.hint).tolist():
            spans = _find_scored_spans(candidates[candidate_idx].as_py(), recognizer)
            spans_by_row[row_indices[candidate_idx]] += (
                span for span in spans if span[3] >= options.threshold
            )
    return [
        _drop_nested_spans(spans) if len(spans) > 1 else spans for spans in spans_by_row
    ]


def _find_scored_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    pattern = regex.compile(recognizer.pattern)
    context_words = recognizer.context.split()
    for match in pattern.finditer(text):
        candidates = [match[0]]
        if recognizer.drops_groups:
            prefixes = (
                match[0].rsplit(" ", n_groups)[0]
                for n_groups in range(1, match[0].count(" ") + 1)
            )
            candidates += filter(pattern.fullmatch, prefixes)
        if valid_match := next(filter(recognizer.is_valid, candidates), None):
            start = match.start()
            end = match.start() + len(valid_match)
            context = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
            words = set(_WORD.findall(context.lower()))
            adjustment = _CONTEXT_BOOST * (
                not words.isdisjoint(context_words)
            ) - _CONTEXT_PENALTY * bool(words & _NEGATIVE_CONTEXT_WORDS)
            yield recognizer.kind, start, end, round(
                min(recognizer.score + adjustment, 1.0), 6
            )


def _drop_nested_spans(spans: Sequence[Span]) -> list[Span]:
    context_free_kinds = {recognizer.kind for recognizer in CONTEXT_FREE_RECOGNIZERS}
    nested, max_end = set(), 0
    for span in sorted(spans, key=lambda span: (span[1], -span[2])):
        if span[2] <= max_end and span[0] not in context_free_kinds:
            nested.add(span)
        max_end = max(max_end, span[2])
    return sorted(
        (span for span in spans if span not in nested), key=lambda span: span[1]
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, max_end = [], 0
    for kind, start, end, _ in spans:
        if start >= max_end:
            parts += text[max_end:start], f"<{kind.upper()}>"
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])
