"""Secrets in texts: assignments, access keys and digests by their form, keys and tokens by their structure.

Long runs of base64 or hexadecimal letters are mostly harmless. Such a run is reported as a private key
or signed token only if it decodes to one: nested lengths must add up, the first fields must be those of
a key format, a token's header must name its algorithm.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from radarwatch.llm.common import read_table

#: Kinds found by form, then by structure; spans that start together come in this order.
BY_FORM = ("assign", "access", "hex")
KINDS = (*BY_FORM, "key", "token")

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
SHORTEST_ASSIGNED = 6

#: What an encoded key can begin with: a DER sequence in base64 or hexadecimal, an OpenSSH key, a wrapped PEM file.
KEY_START = re.compile("(M[A-P][A-Za-z0-9+/]{6})|(b3BlbnNzaC1rZXktdj)|(LS0tLS1CRUdJTi[A-Za-z0-9+/]+)|(30[0-9A-Fa-f]{22,})")
DER, OPENSSH, WRAPPED, DER_AS_HEX = range(1, 5)
LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
#: Letters after line breaks, which may be written as \n or \r, as in JSON.
LINE = re.compile(r"(?:\s|\\[nr])*([A-Za-z0-9+/]+)")
TOKEN = re.compile(r"(e[yw][A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
LARGEST_KEY = 1 << 16  # bytes; keys of 16384 bits take a seventh of this

SSH_MAGIC = b"openssh-key-v1\0"
#: Object identifiers that name password-based encryption: PKCS #5 and PKCS #12.
ENCRYPTED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def decode(letters: str) -> bytes:
    """Base64 of either alphabet without its padding. A last letter that is too many is left out."""
    letters = letters[:len(letters) - (len(letters) % 4 == 1)].replace("-", "+").replace("_", "/")
    return binascii.a2b_base64(letters + "=" * (-len(letters) % 4))


def length_of(data: bytes) -> int:
    """The whole size of the DER item that `data` starts with, -1 if it has no definite length."""
    if len(data) < 2 or data[1] == 0x80:
        return -1
    if data[1] < 0x80:
        return 2 + data[1]
    width = data[1] & 0x7F
    return 2 + width + int.from_bytes(data[2:2 + width]) if width <= 4 and len(data) >= 2 + width else -1


def items_of(data: bytes) -> list[tuple[int, bytes]]:
    """Tag and content of the DER items that make up `data`; none if their lengths don't add up."""
    items = []
    while data:
        size = length_of(data)
        if not 0 < size <= len(data):
            return []
        head = 2 if data[1] < 0x80 else 2 + (data[1] & 0x7F)
        items.append((data[0], data[head:size]))
        data = data[size:]
    return items


def is_private_key(data: bytes) -> bool:
    """Whether DER data is a private key: PKCS #1, DSA, SEC 1, PKCS #8 or encrypted PKCS #8."""
    outer = items_of(data)
    if len(outer) != 1 or outer[0][0] != 0x30:
        return False
    fields = items_of(outer[0][1])
    tags, values = [t for t, _ in fields], [v for _, v in fields]
    if tags == [0x30, 0x04]:
        method = items_of(values[0])
        return bool(method) and method[0][0] == 0x06 and method[0][1].startswith(ENCRYPTED)
    if len(tags) < 3 or tags[0] != 0x02 or values[0] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [0x30, 0x04]:
        method = items_of(values[1])
        return bool(method) and method[0][0] == 0x06 and len(values[2]) > 0
    if tags[1] == 0x04:
        return values[0] == b"\1" and set(tags[2:]) <= {0xA0, 0xA1} and len(values[1]) >= 14
    numbers = tags[:9] == [0x02] * 9 and tags[9:] in ([], [0x30])
    return numbers or (tags == [0x02] * 6 and values[0] == b"\0")


class Base64Reader:
    """Bytes of a base64 text from a position on, across line breaks, as far as they are asked for."""

    def __init__(self, text: str, start: int):
        self.text, self.end, self.letters = text, start, ""

    def first(self, size: int) -> bytes:
        """The first `size` bytes; fewer where the letters end."""
        needed = -(-size * 4 // 3)
        while len(self.letters) < needed and (line := LINE.match(self.text, self.end)):
            taken = line[1][:needed - len(self.letters)]
            self.letters += taken
            self.end = line.start(1) + len(taken)
        return decode(self.letters[:needed])[:size]

    def stop(self) -> int:
        """Where the text read so far ends, padding included."""
        return padded(self.text, self.end, len(self.letters))


def padded(text: str, end: int, letters: int) -> int:
    """The end of a base64 text of so many letters with its padding."""
    padding = "=" * (-letters % 4)
    return end + len(padding) * text.startswith(padding, end)


def has_ssh_key(reader: Base64Reader) -> bool:
    """Whether an OpenSSH private key can be read: cipher, key derivation and its options, the number of
    keys, every public key and the private part, each after its length."""
    def after(place: int) -> int:
        return place + 4 + int.from_bytes(reader.first(place + 4)[place:]) if place <= LARGEST_KEY else place

    place = after(after(after(len(SSH_MAGIC))))
    if place > LARGEST_KEY or reader.first(len(SSH_MAGIC)) != SSH_MAGIC:
        return False
    number, place = int.from_bytes(reader.first(place + 4)[place:]), place + 4
    for _ in range(min(number, LARGEST_KEY) + 1):
        place = after(place)
    return number > 0 and place <= LARGEST_KEY and len(reader.first(place)) == place


def key_end(text: str, found: re.Match) -> int:
    """Where the private key that `found` may begin ends; -1 if there is none."""
    start, run = found.start(), found[0]
    before = text[max(0, start - 2):start]
    if found.lastindex == DER_AS_HEX:
        data = bytes.fromhex(run[:len(run) // 2 * 2])
        size = length_of(data)
        inside = before[-1:].lower() in set("0123456789abcdef")
        return start + 2 * size if not inside and 0 < size <= len(data) and is_private_key(data[:size]) else -1
    if before[-1:] in LETTERS and before not in ("\\n", "\\r"):
        return -1
    if found.lastindex == WRAPPED:
        return padded(text, found.end(), len(run)) if any(keys(decode(run).decode("latin-1"))) else -1
    reader = Base64Reader(text, start)
    if found.lastindex == OPENSSH:
        return reader.stop() if has_ssh_key(reader) else -1
    size = length_of(reader.first(6))
    return reader.stop() if 0 < size <= LARGEST_KEY and is_private_key(reader.first(size)) else -1


def keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key."""
    for found in KEY_START.finditer(text):
        if (end := key_end(text, found)) >= 0:
            yield found.start(), end


def is_signed(header: str) -> bool:
    """Whether a token's first part is a JSON object that names a signature algorithm."""
    try:
        fields = json.loads(decode(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str) and fields["alg"].lower() != "none"


def secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of every finding in order, in characters, ends exclusive."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "api")):  # far quicker than the pattern
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(start, 3, end) for start, end in keys(text)]
    found += [(m.start(), 4, m.end()) for m in TOKEN.finditer(text)
              if not re.match("[A-Za-z0-9_-]", text[max(0, m.start() - 1):m.start()]) and is_signed(m[1])]
    return sorted(found)


@F.arrow_udf(ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long")))
def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """`secrets` as a column function. Null and empty texts have none; long texts are searched whole."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for texts in batches:
        yield pa.array([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in secrets(t.as_py() or "")]
                        for t in texts], span)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per finding: doc_id, kind, start, end and the secret's text. Documents without any have no row.

    Kinds by form: `assign`, a named password, secret, token or key with its value; `access`, an access
    key; `hex`, a digest or key in hexadecimal. Kinds by structure: `key`, an encoded private key; `token`,
    a signed token. Findings of different kinds may overlap.
    """
    found = docs.select("doc_id", "text", F.inline(secret_spans(F.col("text"))))
    return found.select("doc_id", "kind", "start", "end", F.substring("text", (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int")).alias("secret"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's findings: counts of those by form, their digest, and all spans."""
    found = read_table(spark, root, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_form = F.filter("found", lambda s: s["kind"].isin(*BY_FORM))
    return found.select("doc_id", *map(count, BY_FORM), F.sha2(written(by_form), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
