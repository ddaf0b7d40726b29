"""Secret detection and redaction, with structural validation of encoded secrets.

Three kinds are reported on a regex match alone: ``assign`` (a name such as ``password`` and its value),
``access`` (an access key ID) and ``hex`` (32 or more lowercase hex digits). All other candidates are decoded from
base64 or hex and reported only if they parse as a private key or token, or are text that itself contains a secret
(``encoded``). A linear-time regex prefilter selects the texts in a batch for each detector. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from slotcast.llm.arrays import to_list
from slotcast.llm.columns import named, sanitize_text
from slotcast.llm.key_formats import (
    decode_base64,
    detect_key_kind,
    count_token_segments,
)
from slotcast.llm.workers import map_slices

PATTERN_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_VALUE_CHARS = 8

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = r"[0-9a-f]{32,}"
_MIXED_CASE_HEX_PATTERN = r"[0-9a-fA-F]{28,}"
_JWT_PATTERN = r"e[wy][\w-]{10,}(?:\.[\w-]*){2,4}"
_ARMOUR_START_PATTERN = r"-----BEGIN ([A-Z0-9 ]+)-----"
_ARMOUR_PATTERN = _ARMOUR_START_PATTERN + r"([^-]*(?:-(?!----)[^-]*)*)-----END \1-----"
_BASE64_LINE_PATTERN = r"[\w+/-]{19,}"
_BASE64_PATTERN = (
    rf"({_BASE64_LINE_PATTERN}(?:\r?\n{_BASE64_LINE_PATTERN})*)(?:\r?\n[\w+/-]+)?=?=?"
)
_BASIC_AUTH_PATTERN = r"\bBasic ([A-Za-z0-9+/]{8,}=?=?)"

_SPAN_LIST_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A detected secret, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column: an array of ``(kind, start, end)`` spans in code points, with ``end`` exclusive.

    Spans of different kinds may overlap. They are sorted by start, with ties broken by ``PATTERN_KINDS`` order and
    then by kind name. Text is never truncated; null or empty text has no spans. Rows are scanned independently,
    including duplicates. Other columns pass through unchanged, but an existing ``secrets`` column is replaced.
    Empty input returns an empty DataFrame.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    return documents.withColumn(
        "secrets",
        map_slices(
            documents.sparkSession,
            sanitize_text(text),
            _find_secrets_batch,
            return_type,
        ),
    )


def redact_secrets(
    documents: DataFrame, text: str = "text", placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with ``placeholder``, merging overlapping spans.

    For assignments, only the value is redacted so the surrounding text stays readable. All rows and columns are
    preserved. Null text and text without secrets are left unchanged.
    """
    redacted = map_slices(
        documents.sparkSession,
        sanitize_text(text),
        partial(_redact_batch, placeholder),
        "string",
    )
    return documents.withColumn(text, coalesce(redacted, named(text)))


def find_secrets(texts: pa.Array) -> list[list[Span]]:
    """Return the sorted secret spans for each text."""
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for pattern, detector in _DETECTORS:
        candidate_indices = np.flatnonzero(
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        )
        for i, text in zip(
            candidate_indices, to_list(texts.take(candidate_indices)), strict=True
        ):
            spans_by_text[i].extend(detector(text))
    return [
        _sort_and_deduplicate_spans(spans) if spans else spans
        for spans in spans_by_text
    ]


def _matches(pattern: str, text: str) -> Iterator[re.Match]:
    return re.finditer(pattern, text, re.ASCII)


def _find_pattern_spans(kind: str, pattern: str, text: str) -> Iterator[Span]:
    return (Span(kind, *match.span()) for match in _matches(pattern, text))


def _find_assignments(text: str) -> Iterator[Span]:
    return (
        Span("assign", *match.span())
        for match in _matches(_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= MIN_ASSIGNED_VALUE_CHARS
    )


def _find_jwts(text: str) -> Iterator[Span]:
    # Use a zero-width lookahead so an invalid candidate cannot consume a valid token that follows it.
    for match in _matches(rf"(?<![\w-])(?=({_JWT_PATTERN}))", text):
        segments = match[1].split(".")
        if n_segments := count_token_segments(segments):
            kind = "signed_token" if n_segments == 3 else "encrypted_token"
            yield Span(
                kind,
                match.start(),
                match.start() + len(".".join(segments[:n_segments])),
            )


def _find_armoured_keys(text: str) -> Iterator[Span]:
    for match in _matches(_ARMOUR_PATTERN, text):
        # Newlines may be escaped, as in JSON. Skip header lines (they contain a colon) and the OpenPGP checksum line.
        lines = [line.strip() for line in re.split(r"[\r\n]|\\[rn]", match[2])]
        body = " ".join(
            line for line in lines if ":" not in line and not line.startswith("=")
        )
        data = decode_base64("".join(body.split()))
        is_ciphertext = (
            "Proc-Type: 4,ENCRYPTED" in lines and len(data) >= 32 and len(data) % 8 == 0
        )
        if kind := "encrypted_key" if is_ciphertext else detect_key_kind(data):
            yield Span(kind, *match.span())


def _find_base64_secrets(text: str) -> Iterator[Span]:
    for match in _matches(_BASE64_PATTERN, text):
        # A short final line may be part of the blob or just the next word of the text, so try both.
        for end in dict.fromkeys((match.end(), match.end(1))):
            if kind := _detect_decoded_kind(
                decode_base64("".join(text[match.start() : end].split()))
            ):
                yield Span(kind, match.start(), end)
                break
        else:
            for line in (
                _matches(_BASE64_LINE_PATTERN + "=?=?", match[0])
                if "\n" in match[1]
                else ()
            ):
                if kind := _detect_decoded_kind(decode_base64(line[0])):
                    yield Span(
                        kind, match.start() + line.start(), match.start() + line.end()
                    )


def _find_hex_secrets(text: str) -> Iterator[Span]:
    for match in _matches(_MIXED_CASE_HEX_PATTERN, text):
        if len(match[0]) % 2 == 0 and (
            kind := _detect_decoded_kind(bytes.fromhex(match[0]))
        ):
            yield Span(kind, *match.span())


def _find_basic_auth(text: str) -> Iterator[Span]:
    for match in _matches(_BASIC_AUTH_PATTERN, text):
        if re.fullmatch(rb"[\w.@+-]+:[!-~]{4,}", decode_base64(match[1])):
            yield Span("login", *match.span(1))


def _detect_decoded_kind(data: bytes) -> str | None:
    """Return the kind of secret in decoded bytes, if any. Recursion terminates because decoding shrinks the input."""
    if kind := detect_key_kind(data):
        return kind
    try:
        decoded_text = data.decode()
    except UnicodeDecodeError:
        return None
    return (
        "encoded"
        if any(any(detector(decoded_text)) for _, detector in _DETECTORS)
        else None
    )


# (prefilter pattern, detector) pairs. A detector can only find secrets in text that matches its prefilter.
_DETECTORS = (
    (_ASSIGNMENT_PATTERN, _find_assignments),
    (_ACCESS_KEY_PATTERN, partial(_find_pattern_spans, "access", _ACCESS_KEY_PATTERN)),
    (_HEX_PATTERN, partial(_find_pattern_spans, "hex", _HEX_PATTERN)),
    (_JWT_PATTERN, _find_jwts),
    (_ARMOUR_START_PATTERN, _find_armoured_keys),
    (_BASE64_LINE_PATTERN, _find_base64_secrets),
    (_MIXED_CASE_HEX_PATTERN, _find_hex_secrets),
    (_BASIC_AUTH_PATTERN, _find_basic_auth),
)


def _sort_and_deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Sort spans and drop validated spans nested in another, such as the base64 body of an ASCII-armoured key."""
    deduplicated = [
        span for kind in PATTERN_KINDS for span in spans if span.kind == kind
    ]
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if span.kind not in PATTERN_KINDS and span.end > max_end:
            deduplicated.append(span)
            max_end = span.end
    return sorted(deduplicated, key=lambda span: span.start)


def _find_secrets_batch(texts: pa.Array) -> pa.Array:
    return pa.array(find_secrets(texts), _SPAN_LIST_TYPE)


def _get_redaction_range(text: str, span: Span) -> tuple[int, int]:
    """Return the range to redact: the value for an assignment, otherwise the entire span."""
    if span.kind == "assign":
        return re.compile(_ASSIGNMENT_PATTERN, re.ASCII).match(text, span.start).span(2)
    return span.start, span.end


def _redact_batch(placeholder: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for unchanged ones to avoid serializing them back to the JVM."""
    redacted: list[str | None] = [None] * len(texts)
    for i, spans in enumerate(find_secrets(texts)):
        if spans:
            text, clean_parts, position = texts[i].as_py(), [], 0
            for start, end in sorted(
                _get_redaction_range(text, span) for span in spans
            ):
                if start >= position:
                    clean_parts.append(text[position:start])
                position = max(position, end)
            redacted[i] = placeholder.join([*clean_parts, text[position:]])
    return pa.array(redacted, pa.string())
