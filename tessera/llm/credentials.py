"""Secrets in source code, configuration and prose.

Known shapes are found by patterns: assignments to telling names, cloud access keys, long
hexadecimal strings and private key blocks. An assignment-aware lexer finds the rest: it reads name-literal pairs
(``name = "..."``, ``"name": '...'``, ``NAME=...``), follows constants through later assignments
(``client.auth = NAME``) and scores each literal by the most sensitive name that it reaches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import span_summary

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A private key from its BEGIN line to its END line, also within a quoted string.
KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+"
    r"-----END [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----")
KINDS = ["assign", "access", "hex", "literal"]
PATTERN_KINDS = KINDS[:3]
SHORTEST_VALUE = 12

#: How telling each word of an assigned name is.
NAME_WORDS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 1.0,
    "credentials": 1.0, "apikey": 1.0, "token": 0.9, "bearer": 0.9, "pass": 0.8, "private": 0.7, "auth": 0.7,
    "signing": 0.6, "access": 0.5, "key": 0.5,
}
THRESHOLD = 0.6
_NAME_SIGNS = "0123456789.-"
_NAME_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_" + _NAME_SIGNS
#: A quoted literal up to its closing quote or the line's end, a name, or the place where a bare value starts.
_VALUE = re.compile(r"""[:=>]*+[ \t]*+(?:(["'])((?:(?!\1)[^\n\\]|\\.)++)(\1?)|(?=([A-Za-z_][\w.]*)?))""", re.A)
_BARE = re.compile(r"[^\s,;]*+")
#: Code in place of a bare value: a name, a call or item of one, or a reference to a variable.
_EXPRESSION = re.compile(r"[A-Za-z_.]+(?:[(\[]|\Z)|\$\{")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")


def name_score(name: str) -> float:
    """Sum of the weights of the words in a name (``dbPassword``, ``API_KEY``), at most one."""
    return min(1.0, sum(NAME_WORDS.get(w.lower(), 0.0) for w in _WORDS.findall(name)))


def _assigned_name(before: str) -> str:
    """The name that ends ``before``, perhaps in quotes or brackets; empty if there is none."""
    before = before.rstrip(" \t").rstrip("\"']")
    return before[len(before.rstrip(_NAME_CHARS)):].lstrip(_NAME_SIGNS)


def _looks_random(literal: str) -> bool:
    """Long enough, without blanks, and mixing letters with digits or signs, as generated values do."""
    return (len(literal) >= SHORTEST_VALUE and not re.search(r"\s", literal) and len(set(literal)) >= 6
            and bool(re.search(r"[A-Za-z]", literal)) and bool(re.search(r"[^A-Za-z.]", literal)))


def sensitive_literals(text: str, known: Container[tuple[int, int]] = ()) -> list[tuple[int, int]]:
    """(start, end) of literals that reach a sensitive name, through constants if need be.

    A literal is quoted, or a bare value up to a blank, comma or semicolon, as configuration files
    have them. Assignments inside a quoted literal count too, unless all of it is a secret. Bare
    values in ``known`` are left out.
    """
    constants: dict[str, tuple[int, int]] = {}
    secrets: set[tuple[int, int]] = set()
    # Ends of the last secret, of the quoted literal around a sign, and of the last bare value.
    after = close = stop = upto = 0
    for sign in re.finditer("[:=]", text):
        # No name holds a sign, so it starts after the last one.
        before, upto = upto, sign.end()
        if sign.start() < after:
            continue
        name = _assigned_name(text[before:sign.start()])
        # Without a name the value is not looked at, so a long run of signs is read once.
        if not name:
            continue
        score, limit = name_score(name), close if sign.start() < close else len(text)
        value = _VALUE.match(text, sign.start() + 1, limit)
        nested = False
        if value[1]:
            span = value.span(2)
            if value[3] and limit == len(text):
                close = span[1]
            if score >= THRESHOLD and _looks_random(text[span[0]:span[1]]):
                after = value.end()
        elif value[4] in constants:
            span = constants[value[4]]
        else:
            start, nested = value.end(), sign.start() < stop
            if start >= stop:
                stop = _BARE.match(text, start).end()
            end = min(stop, limit)
            while end > start and text[end - 1] in "\"'":
                end -= 1
            span = start, end
            if start == end or _EXPRESSION.match(text, start, end):
                # The name now holds something unknown.
                constants.pop(name, None)
                continue
            if score >= THRESHOLD:
                after = end
                if span in known:
                    score = 0.0
        # A value inside another bare one names no constant, so a long run of assignments is read once.
        if not nested:
            constants[name] = span
        if score >= THRESHOLD:
            secrets.add(span)
    return [s for s in sorted(secrets) if _looks_random(text[s[0]:s[1]])]


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points, by start and then in the order of KINDS."""
    if not text:
        return []
    found = [(*m.span(), "hex") for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    if "PRIVATE KEY" in text:
        found += [(*m.span(), "literal") for m in KEY_BLOCK.finditer(text)]
    if "=" in text or ":" in text:
        assigned = [m for m in ASSIGNMENT.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
        found += [(*m.span(), "assign") for m in assigned]
        found += [(*span, "literal") for span in sensitive_literals(text, {m.span(1) for m in assigned})]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): where each whole text holds secrets.

    ``spans`` is an array of (kind, start, end), empty for null and empty texts. Overlapping spans
    of different kinds are all listed. Repeated rows keep a row each; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t.as_py())]
                     for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    type_ = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {type_}, spans array<struct<kind:string,start:int,end:int>>")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, each secret in ``text`` replaced by ``mark`` (overlapping ones by a single mark)."""

    def clean(text: str | None) -> str | None:
        spans = find_secrets(text)
        if not spans:
            return text
        parts, upto = [], 0
        for start, end, _ in spans:
            if start >= upto:
                parts += [text[upto:start], mark]
            upto = max(upto, end)
        return "".join(parts) + text[upto:]

    return map_text(docs, clean)


def map_text(docs: DataFrame, change: Callable[[str | None], str | None]) -> DataFrame:
    """``docs`` with ``change`` applied to each text; every other column stays."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([change(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(apply, docs.schema)


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets of each known shape, and all spans including those the lexer adds."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *span_summary(PATTERN_KINDS))
