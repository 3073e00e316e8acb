"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all detectors. Each detector's regex runs only at
the offsets where its keywords start, and secrets with an embedded checksum are then validated.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from quayflow.llm.batches import Batches, rechunk_batches, map_batches
from quayflow.llm.corpus import repartition_if_small, texts

# Standard encoding alphabets, ordered by digit value, and the Bech32 checksum generator.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six characters are the Base62 CRC-32 of the token's random part."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def has_base58_check(key: str) -> bool:
    """Check whether the last four decoded bytes match the payload's double SHA-256 prefix."""
    value = _decode_base_n(key, BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(key: str) -> bool:
    """Check whether ``key`` has a valid Bech32 checksum (BIP 173)."""
    prefix, _, data = key.lower().rpartition("1")
    expanded = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    remainder = 1
    for value in [*expanded, *map(BECH32.index, data)]:
        top_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (top_bits >> bit & 1)
    return remainder == 1


class Detector(NamedTuple):
    """A detection rule for one kind of secret.

    Every match of ``pattern`` starts with one of the lowercase ``keywords``. The secret is the last
    capture group, or the full match if there are no groups. It is reported if it has at least
    ``least`` characters and passes ``check``. A detector without keywords sets ``alphabet``
    instead, and is tried at the start of each run of ``least`` or more of those characters.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    least: int = 1
    check: Callable[[str], bool] = bool
    alphabet: str = ""


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        least=8,
    ),
    Detector("access", "AKIA[A-Z0-9]+", ("akia",), least=16),
    Detector("hex", "[0-9a-f]+", least=32, alphabet="0123456789abcdef"),
    Detector(
        "github",
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        check=has_crc32_suffix,
    ),
    Detector("npm", r"\bnpm_[A-Za-z0-9]{36}\b", ("npm_",), check=has_crc32_suffix),
    Detector(
        "wallet",
        rf"\b[xyzt]prv[{BASE58}]{{107}}\b",
        ("xprv", "yprv", "zprv", "tprv"),
        check=has_base58_check,
    ),
    Detector(
        "age",
        rf"\bAGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        ("age-secret-key-1",),
        check=has_bech32_check,
    ),
)


class Span(NamedTuple):
    """A detected secret's kind and code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Scanner:
    """Scans text for secrets using precompiled detectors.

    Each span covers only the secret, or the full regex match if ``whole_matches`` is set.
    """

    def __init__(
        self, detectors: Sequence[Detector] = DETECTORS, whole_matches: bool = False
    ):
        self._detectors = detectors
        self._whole_matches = whole_matches
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._keywords = ahocorasick.Automaton()
        self._alphabets = {}
        for index, detector in enumerate(detectors):
            for keyword in detector.keywords:
                _, existing_indices = self._keywords.get(keyword, (0, ()))
                self._keywords.add_word(
                    keyword, (len(keyword), (*existing_indices, index))
                )
            if detector.alphabet:
                self._alphabets[index] = bytes(
                    chr(x) in detector.alphabet for x in range(256)
                )
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[Span]:
        """Return the leftmost non-overlapping secrets per kind, sorted by start, then detector."""
        spans, last_end = [], defaultdict(int)
        for start, index in sorted(self._hits(text)):
            if start >= last_end[index] and (
                match := self._patterns[index].match(text, start)
            ):
                last_end[index] = match.end()
                detector = self._detectors[index]
                group = match.re.groups
                if len(match[group]) >= detector.least and detector.check(match[group]):
                    span_group = 0 if self._whole_matches else group
                    spans.append(
                        (match.start(span_group), index, match.end(span_group))
                    )
        return [
            Span(self._detectors[i].kind, start, end) for start, i, end in sorted(spans)
        ]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per code point so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._keywords):
            for last_pos, (length, indices) in self._keywords.iter(
                ascii_bytes.lower().decode()
            ):
                yield from ((last_pos + 1 - length, index) for index in indices)
        for index, lookup_table in self._alphabets.items():
            mask = ascii_bytes.translate(lookup_table) + b"\0"
            end = 0
            while (start := mask.find(b"\1" * self._detectors[index].least, end)) >= 0:
                yield start, index
                end = mask.index(b"\0", start)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each row for secrets, returning ``doc_id`` and ``spans`` (see :class:`Span`) in order.

    Spans of different kinds may overlap, and ties on start offset follow the order of
    ``detectors``. Null, empty or secret-free text has no spans. With ``whole_matches``, each span
    covers the full regex match, so an assignment starts at its keyword instead of its value.
    """

    def scan_batches(batches: Batches) -> Batches:
        scanner = Scanner(detectors, whole_matches)
        for chunk in rechunk_batches(batches, "text"):
            spans = pa.array(map(scanner.scan, chunk["text"].to_pylist()), _SPANS_TYPE)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "spans": spans})

    schema = "doc_id long, spans array<struct<kind string, start long, end long>>"
    return map_batches(texts(repartition_if_small(docs)), scan_batches, schema)


def redact_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace secrets with ``<kind>`` placeholders, returning ``doc_id`` and ``text`` for each row.

    Overlapping secrets are merged into one placeholder. Null text becomes an empty string.
    """

    def redact_batches(batches: Batches) -> Batches:
        scanner = Scanner(detectors)
        for chunk in rechunk_batches(batches, "text"):
            redacted = [
                _redact_spans(text, scanner.scan(text))
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "text": redacted})

    return map_batches(
        texts(repartition_if_small(docs)), redact_batches, "doc_id long, text string"
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"<{span.kind}>"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])
