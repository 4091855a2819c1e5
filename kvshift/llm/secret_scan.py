"""Secrets in texts: assignments and key ids by their form, keys and signed tokens by their structure.

Encoded text is everywhere in a corpus, so what merely looks random is no finding.  A candidate is decoded
first and its inside is read: a private key must be a sequence of the right members whose nested lengths fill each
other exactly, a signed token must begin with a header that names its algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

FORMS = {
    "assign": re.compile(r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"()AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"()[0-9a-f]{16,}"),
}
"""Secrets known by their form alone; an assigned value counts from a length on."""

LEAST_VALUE = 12

KINDS = [*FORMS, "key", "signed"]
"""All kinds, in the order in which spans with one start are listed."""

TOKEN = re.compile(r"(?<![\w.-])(eyJ[\w-]+)\.([\w-]{4,})\.[\w-]{16,}", re.ASCII)
BASE64_KEY, OPENSSH_KEY, HEX_KEY = re.compile(r"M[A-P][A-Za-z0-9+/_-]{14}"), re.compile("b3BlbnNzaC1rZXktdjEA"), re.compile(r"30[0-9A-Fa-f]{22}")
"""Starts of keys.  They begin with fixed letters, which are searched for much faster than a look behind them."""

NAMES = ("passw", "secret", "token", "api")
"""One of these is in every assignment."""

SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06
OPENSSH = b"openssh-key-v1\0"

LONGEST_KEY = 1 << 16
"""Bytes of the longest private key; keys of 32,768 bits take some 19,000."""


def der_header(data: bytes, at: int = 0) -> tuple[int, int, int] | None:
    """``(tag, start, end)`` of the element at a place, its end perhaps beyond the data."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        more = size & 0x7F
        if not 1 <= more <= 3 or start + more > len(data):
            return None
        size, start = int.from_bytes(data[start : start + more], "big"), start + more
    return tag, start, start + size


def der_members(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill a range exactly; None if they do not."""
    found = []
    while start < end:
        element = der_header(data, start)
        if element is None or element[2] > end:
            return None
        found.append(element)
        start = element[2]
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are exactly one private key, wrapped or bare, of the RSA, DSA or elliptic-curve kind."""
    outer = der_header(data)
    if outer is None or outer[0] != SEQUENCE or outer[2] != len(data):
        return False
    members = der_members(data, outer[1], outer[2])
    if not members or members[0][0] != INTEGER or members[0][2] - members[0][1] != 1:
        return False
    tags, version = [m[0] for m in members], data[members[0][1]]
    if tags[1:3] == [SEQUENCE, OCTETS] and version <= 1:
        names = der_members(data, *members[1][1:])
        return bool(names) and names[0][0] == OBJECT_ID
    if tags[1:2] == [OCTETS]:
        return version == 1 and members[1][2] - members[1][1] >= 16
    return len(tags) in (6, 9) and set(tags) == {INTEGER} and version == 0


def openssh_length(data: bytes) -> int | None:
    """Length of the key file that begins the data: its named strings, key count, public and private parts."""
    at = len(OPENSSH)
    for field in range(6):
        if field == 3:
            if data[at : at + 4] != b"\0\0\0\1":
                return None
            at += 4
            continue
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at if at <= len(data) else None


def _encoded(text: str, start: int, digits: int, allowed: re.Pattern) -> tuple[str, int]:
    """The next digits of an encoding, line breaks skipped, and the place after them."""
    parts, at = [], start
    while digits > 0:
        run = allowed.match(text, at, at + digits)
        if run is None:
            break
        parts.append(run[1])
        digits -= len(run[1])
        at = run.end(1)
        if digits > 0:
            skipped = LINE_BREAK.match(text, at)
            if skipped is None:
                break
            at = skipped.end()
    return "".join(parts), at


LINE_BREAK = re.compile(r"[ \t]*(?:\\r)?(?:\\n|\r?\n)[ \t]*")
BASE64_RUN, HEX_RUN = re.compile(r"([A-Za-z0-9+/_-]+)"), re.compile(r"([0-9A-Fa-f]+)")


def _from_base64(digits: str) -> bytes:
    digits = digits.replace("-", "+").replace("_", "/")
    return base64.b64decode(digits[: len(digits) - (len(digits) % 4 == 1)] + "=" * (-len(digits) % 4 % 3))


def confirmed_keys(text: str) -> Iterator[tuple[int, int]]:
    """Places of private keys in base64, which may run over several lines, or in hexadecimal digits."""
    base64_key = BASE64_RUN, _from_base64, 6
    for candidate, (allowed, decode, per_digit) in [(BASE64_KEY, base64_key), (OPENSSH_KEY, base64_key), (HEX_KEY, (HEX_RUN, bytes.fromhex, 4))]:
        past = 0
        for found in candidate.finditer(text):
            before = text[found.start() - 1 : found.start()]
            if found.start() < past or before == "=" or allowed.match(before):
                continue
            if candidate is OPENSSH_KEY:
                digits, end = _encoded(text, found.start(), LONGEST_KEY * 8 // 6, allowed)
                data = _from_base64(digits)
                length = openssh_length(data)
                if length is None:
                    continue
                _, past = _encoded(text, found.start(), -(-length * 8 // 6), allowed)
            else:
                outer = der_header(decode(found[0]))
                inner = der_header(decode(found[0]), outer[1]) if outer else None
                if inner is None or inner[0] != INTEGER or outer[2] > LONGEST_KEY:
                    continue
                needed = -(-outer[2] * 8 // per_digit)
                digits, end = _encoded(text, found.start(), needed, allowed)
                if len(digits) < needed or not is_private_key(decode(digits)[: outer[2]]):
                    continue
                past = end
            yield found.start(), past


def confirmed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Places of signed tokens: three dotted parts of which the first decodes to a header with an algorithm."""
    for found in TOKEN.finditer(text):
        try:
            header = json.loads(_from_base64(found[1]))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            yield found.span()


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret, in code points, by start and then kind."""
    folded = text.lower()
    forms = {kind: form for kind, form in FORMS.items() if kind != "assign" or any(name in folded for name in NAMES)}
    found = [
        (m.start(), kind, m.end()) for kind, form in forms.items() for m in form.finditer(text) if kind != "assign" or len(m[1]) >= LEAST_VALUE
    ]
    found += [(start, "key", end) for start, end in confirmed_keys(text)]
    if "eyJ" in text:
        found += [(start, "signed", end) for start, end in confirmed_tokens(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` of every document: its secrets as structs of kind, start and end, in order.

    Starts and ends are code points, the end exclusive.  A null or empty text has none; repeated rows and ids
    give a row each; an empty table gives no rows.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in find_secrets(text.as_py() or "")] for text in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(found, spans)], names=["id", "spans"])

    kept = docs.select(id_col, text_col)
    id_type = kept.schema[0].dataType.simpleString()
    return kept.mapInArrow(scan, f"id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")
