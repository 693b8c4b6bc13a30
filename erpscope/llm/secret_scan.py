"""Find secrets in texts: known forms, and strings that look random.

Text that people write is cheap for a tokenizer trained on text: each token
covers several characters. Random strings are not. A long run of key
characters with few characters per token is reported, or the part of it that
has few, unless it is a digest, an identifier or in a known form.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from string import ascii_letters, digits

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from erpscope.llm.bpe import PATTERN
from erpscope.llm.encoding import text_slices, tokenizer_path
from erpscope.sources.tables import table_path

# A name that announces a secret, and its value.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

# Strings tested for randomness: runs of key characters with a letter.
LEAST_CHARS = 20
SEPARATORS = "+/_=-"
WORD = ascii_letters + digits
_RUN = re.compile(rf"[A-Za-z0-9{SEPARATORS}]{{{LEAST_CHARS},}}")
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.I)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
# Either of them between separators.
_HARMLESS = re.compile(rf"(?<![A-Za-z0-9])(?:{_UUID.pattern}|{_DIGEST.pattern})(?![A-Za-z0-9])", re.I)
# Words and numbers joined by separators, such as file names, dates and versions.
_IDENTIFIER = re.compile(r"(?:[A-Za-z]+|[0-9]+)(?:[-_/+=]+(?:[A-Za-z]+|[0-9]+))*[0-9]{0,4}[-_/+=]*")
# Random base64 has about 1.4 characters per token, prose over 3.
MOST_CHARS_PER_TOKEN = 2.0
# Without a digit the string could be rare words, so it needs fewer.
MOST_CHARS_PER_TOKEN_OF_LETTERS = 1.5
# Text with so many characters more than that for its tokens ends a random string.
READABLE_CHARS = 8


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of secrets in a known form, by start, then kind."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _gaps(start: int, end: int, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What ``spans``, ordered by start, leave of start to end."""
    for a, b in spans:
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def _looks_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    if len(string) < LEAST_CHARS or not any(map(str.isalpha, string)):
        return False
    if not any(map(str.isdigit, string)):
        return len(string) < MOST_CHARS_PER_TOKEN_OF_LETTERS * len(vocabulary.encode_ordinary(string))
    if _DIGEST.fullmatch(string) or _UUID.fullmatch(string) or _IDENTIFIER.fullmatch(string):
        return False
    return len(string) < MOST_CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(string))


def _dense_stretches(string: str, vocabulary: tiktoken.Encoding) -> Iterator[tuple[int, int]]:
    """Longest stretches of tokens that are short on average, each ended by readable text."""
    ends = [0, *accumulate(map(len, vocabulary.decode_tokens_bytes(vocabulary.encode_ordinary(string))))]
    i = first = last = 0
    total = most = 0.0
    while i < len(ends) - 1:
        total += MOST_CHARS_PER_TOKEN - (ends[i + 1] - ends[i])
        i += 1
        if total > most:
            most, last = total, i
        if total <= max(0.0, most - READABLE_CHARS) or i == len(ends) - 1:
            if most:
                yield ends[first], ends[last]
                i = last
            first = last = i
            total = most = 0.0


def _random_parts(run: str, vocabulary: tiktoken.Encoding) -> Iterator[tuple[int, int]]:
    """Random-looking parts of a run that is readable on the whole, such as a path with a key in it.

    A part reaches to the next separators, as a key may begin with letters
    that form a word, unless that makes it readable.
    """
    for start, end in _gaps(0, len(run), [m.span() for m in _HARMLESS.finditer(run)]):
        done = tested = start
        for a, b in _dense_stretches(run[start:end], vocabulary):
            a = max(start + a, done)
            stretch = run[a:start + b].strip(SEPARATORS)
            a = run.index(stretch, a)
            b = a + len(stretch)
            if stretch and b > tested:
                first = done + len(run[done:a].rstrip(WORD).rstrip(SEPARATORS))
                last = end - len(run[b:end].lstrip(WORD).lstrip(SEPARATORS))
                # A key may begin or end with separators; the outermost one belongs to the readable text.
                first += first > 0 and run[first] in SEPARATORS
                last -= last < len(run) and run[last - 1] in SEPARATORS
                tested = last
                if _looks_random(run[first:last], vocabulary):
                    yield first, last
                    done = last
                    continue
            if _looks_random(stretch, vocabulary):
                yield a, b
                done = b


def random_strings(text: str, vocabulary: tiktoken.Encoding, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans of random-looking strings outside the known forms."""
    found = []
    for start, end in _gaps(0, len(text), [(a, b) for a, b, _ in known]):
        for m in _RUN.finditer(text, start, end):
            run = m[0]
            if _looks_random(run, vocabulary):
                found.append((m.start(), m.end(), "random"))
            elif any(map(str.isdigit, run)) and not _IDENTIFIER.fullmatch(run):
                found += [(m.start() + a, m.start() + b, "random") for a, b in _random_parts(run, vocabulary)]
    return found


def scan_secrets(docs: DataFrame, ranks: str | None = None, mask: str | None = None) -> DataFrame:
    """All columns of ``docs`` plus ``secrets``: an array of (start, end, kind).

    Spans count code points, the end excluded, ordered by start, then by kind
    as in KINDS. A null text has none. With ``mask``, that string replaces the
    spans in ``text``; the spans still refer to the text as it was. A column
    ``secrets`` of ``docs`` is replaced.
    """
    docs = docs.drop("secrets")
    path = ranks or tokenizer_path("byte_bpe_50k.tiktoken")
    at = docs.columns.index("text")
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(path)
        for part in (p for b in batches for p in text_slices(b)):
            texts, found = part.column(at).to_pylist(), []
            for i, text in enumerate(texts):
                known = known_forms(text or "")
                own = sorted(known + random_strings(text or "", vocabulary, known), key=lambda s: (s[0], KINDS.index(s[2])))
                found.append([dict(zip(("start", "end", "kind"), s)) for s in own])
                if own and mask is not None:
                    texts[i] = masked(text, own, mask)
            columns = [*part.columns, pa.array(found, spans)]
            columns[at] = pa.array(texts, part.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "secrets"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, secrets array<struct<start: bigint, end: bigint, kind: string>>")


def masked(text: str, spans: list[tuple[int, int, str]], mask: str) -> str:
    """The text with ``mask`` in place of each run of overlapping spans."""
    out, end = [], 0
    for a, b, _ in spans:
        if a >= end:
            out += [text[end:a], mask]
        end = max(end, b)
    return "".join(out) + text[end:]


def secret_report(scanned: DataFrame) -> DataFrame:
    """Counts and spans per document, from the result of ``scan_secrets``.

    doc_id, n_assign, n_access, n_hex, base_sha256 (hex digest of the known
    forms as kind:start:end, joined by commas) and spans (all, likewise).
    """
    listed = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"CAST(size(filter(secrets, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in KINDS[:3]]
    base = listed.format("filter(secrets, s -> s.kind <> 'random')")
    return scanned.selectExpr(
        "doc_id", *counts, f"sha2(CAST({base} AS BINARY), 256) AS base_sha256", f"{listed.format('secrets')} AS spans"
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents, one row each."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return secret_report(scan_secrets(docs))
