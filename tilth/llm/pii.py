"""Detection and redaction of personally identifiable information (PII) by anchor expansion.

One Aho-Corasick pass over a text finds anchors that may indicate PII: at-signs, digits, URL schemes and keywords.
Parsers from :mod:`tilth.llm.pii_parsers` run only at those anchors, to find span boundaries and validate the content.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import ArrayType

from tilth.llm import pii_parsers as parsers
from tilth.llm.texts import TextBatches, annotate
from tilth.schema import BIGINT, STRING, struct

# Maps each kind of PII to its parser and the lowercase anchors that trigger it.
KINDS = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip_address, list(string.digits)),
    "card": (parsers.card, list(string.digits)),
    "phone": (parsers.phone, [f"+{digit}" for digit in string.digits]),
    "local_phone": (parsers.local_phone, ["fax", "phone", "tel:", "telephone"]),
    "login": (parsers.login, ["://"]),
    "address": (
        parsers.street_address,
        [" avenue", " boulevard", " drive", " lane", " road", " street"],
    ),
    "iban": (parsers.iban, ["iban"]),
    "ssn": (parsers.social_security_number, ["social security", "ssn"]),
    "account": (parsers.account_number, ["account", "acct"]),
    "secret": (
        parsers.secret,
        [
            "access_key",
            "api key",
            "api_key",
            "apikey",
            "passwd",
            "password",
            "secret",
            "token",
        ],
    ),
}

SPAN_SCHEMA = struct(kind=STRING, start=BIGINT, end=BIGINT)

Span = tuple[str, int, int]


class PiiScanner:
    """Scans text for the given kinds of PII, using an Aho-Corasick automaton over their anchors."""

    def __init__(self, kinds: Iterable[str] = KINDS) -> None:
        self.kinds = list(kinds)
        parsers_by_anchor = defaultdict(list)
        for kind_idx, kind in enumerate(self.kinds):
            parser, anchors = KINDS[kind]
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind_idx, parser))
        self._automaton = ahocorasick.Automaton()
        for anchor, anchor_parsers in parsers_by_anchor.items():
            self._automaton.add_word(
                anchor, (len(anchor), anchor[0].isalpha(), anchor_parsers)
            )
        self._automaton.make_automaton()

    def spans(self, content: bytes) -> list[Span]:
        """Return the valid PII spans in a UTF-8 text as code point offsets, sorted by kind and then by start."""
        # Lowercasing the bytes only affects A-Z, so offsets are the same in both strings.
        text = content.decode(errors="replace")
        lowercase_text = content.lower().decode(errors="replace")
        cursors, matches = [0] * len(self.kinds), []
        for last_idx, (length, is_word, anchor_parsers) in self._automaton.iter(
            lowercase_text
        ):
            anchor_start = last_idx + 1 - length
            if (
                is_word
                and anchor_start
                and text[anchor_start - 1].isalpha()
                and text[anchor_start].islower()
            ):
                continue
            for kind_idx, parser in anchor_parsers:
                if anchor_start >= cursors[kind_idx]:
                    start, cursors[kind_idx], is_valid = parser(
                        text, anchor_start, last_idx + 1, cursors[kind_idx]
                    )
                    if is_valid:
                        matches.append((kind_idx, start, cursors[kind_idx]))
        return [
            (self.kinds[kind_idx], start, end)
            for kind_idx, start, end in sorted(matches)
        ]


def find_pii(docs: DataFrame, kinds: Sequence[str] = tuple(KINDS)) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match, in one pass without a shuffle.

    Offsets are in code points, and the end is exclusive. Spans are sorted by kind, in the order given, then by start.
    Spans of the same kind never overlap, but spans of different kinds may. A candidate that fails validation is
    dropped without searching it for a valid substring. A null or empty text has no spans. All rows and all other
    columns are preserved; an existing ``spans`` column is replaced.
    """

    def scan_batches(batches: TextBatches) -> Iterator[list[list[list[Span]]]]:
        scanner = PiiScanner(kinds)
        return ([list(map(scanner.spans, texts))] for texts in batches)

    return annotate(docs, struct(spans=ArrayType(SPAN_SCHEMA)), scan_batches)


def redact_pii(docs: DataFrame, kinds: Sequence[str] = tuple(KINDS)) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the earliest span (the longest on a tie). Null texts and
    texts without PII are unchanged. All rows and all other columns are preserved.
    """

    def redact_batches(batches: TextBatches) -> Iterator[list[list[str | None]]]:
        scanner = PiiScanner(kinds)
        return (
            [[_redact_spans(text, scanner.spans(text)) for text in texts]]
            for texts in batches
        )

    rows = annotate(
        docs.select("text", F.struct("*").alias("row")),
        struct(redacted=STRING),
        redact_batches,
    )
    return rows.select(
        col("row").withField("text", coalesce("redacted", "text")).alias("row")
    ).select("row.*")


def _redact_spans(content: bytes, spans: Sequence[Span]) -> str | None:
    """Return the redacted text, or None if there are no spans, to avoid sending unchanged text back to the JVM."""
    if not spans:
        return None
    text = content.decode(errors="replace")
    parts = []
    cursor = 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
