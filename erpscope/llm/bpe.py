"""Byte-level byte-pair encoding and decoding as recursive SQL in DuckDB.

Each Spark task hands the distinct new words of its texts to an in-process
DuckDB. There, a word is a set of (position, token) rows. Every step joins
neighbouring tokens with the merge table and contracts the leftmost pair of
least rank in each word, until no word has a pair left. Decoding joins the ids
with the vocabulary and concatenates the bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from erpscope.llm.encoding import PieceEncoder, gather, text_slices, tokenizer_path
from erpscope.sources.tables import table_path

# The words that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A pair's rank and place are packed in one number (place in the lower 40 bits):
# its minimum is the leftmost pair of least rank. Words leave the recursion when
# they have no pair. Positions ascend over all words.
_ENCODE = """
WITH RECURSIVE step AS (
    SELECT word, pos, id, 0::BIGINT AS best FROM symbols
    UNION ALL
    (WITH pairs AS (
        SELECT word, pos, id, previous, (merged << 40) + pos AS rank
        FROM (
            SELECT word, pos, id,
                   CASE WHEN lead(word) OVER w = word THEN lead(id) OVER w END AS next_id,
                   CASE WHEN lag(word) OVER w = word THEN lag(pos) OVER w END AS previous
            FROM step WHERE best IS NOT NULL WINDOW w AS (ORDER BY pos)
        ) LEFT JOIN merges ON first_id = id AND second_id = next_id
    ), least AS (SELECT word, min(rank) AS best FROM pairs GROUP BY word)
    SELECT word, pos, CASE WHEN best & 1099511627775 = pos THEN (best >> 40)::INTEGER ELSE id END, best
    FROM pairs JOIN least USING (word)
    WHERE best IS NULL OR previous IS NULL OR previous <> best & 1099511627775)
)
SELECT word, id FROM step WHERE best IS NULL ORDER BY pos
"""

_DECODE = """
SELECT doc, string_agg(hex, '' ORDER BY pos) AS hex
FROM tokens JOIN vocabulary USING (id) GROUP BY doc
"""


class SqlEncoder:
    """Encodes and decodes with the ranks of a .tiktoken file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self._table("merges", dict(zip(("first_id", "second_id", "merged"), map(np.array, zip(*merges)))))
        self._table("vocabulary", {
            "id": np.array(list(self.ranks.values())), "hex": [token.hex() for token in self.ranks],
        })
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        # Neighbouring bytes that no token holds: no merge crosses them.
        self._apart = np.ones((256, 256), bool)
        for token in self.ranks:
            self._apart[list(token[:-1]), list(token[1:])] = False
        self._words = regex.compile(PATTERN)
        self.encode = PieceEncoder(self._encode_pieces)

    def _table(self, name: str, columns: dict) -> None:
        self._db.register("given", pa.table(columns))
        self._db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self._db.unregister("given")

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        words = [self._words.findall(p) for p in pieces]
        number: dict[str, int] = {}
        use = np.array([number.setdefault(w, len(number)) for own in words for w in own], np.int64)
        if not len(use):
            return np.zeros(0, np.uint32), np.zeros(len(pieces), np.int64)
        coded = [w.encode() for w in number]
        size = np.array([len(c) for c in coded])
        # Words are cut there, so the recursion sees short ones.
        text = np.frombuffer(b"".join(coded), np.uint8)
        starts = np.append(True, self._apart[text[:-1], text[1:]])
        starts[(np.cumsum(size) - size)] = True
        self._table("symbols", {
            "word": np.cumsum(starts, dtype=np.int32) - 1, "pos": np.arange(len(text)), "id": self._bytes[text],
        })
        found = self._db.execute(_ENCODE).fetchnumpy()
        of = np.repeat(np.arange(len(size)), size)[starts]
        ids, tokens = found["id"].astype(np.uint32), np.bincount(of[found["word"]], minlength=len(size))
        per_piece = np.add.reduceat(
            np.append(tokens[use], 0), np.cumsum([0] + [len(own) for own in words])[:-1]
        ) * np.array([len(own) > 0 for own in words])
        return gather(ids, (np.cumsum(tokens) - tokens)[use], tokens[use]), per_piece

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        size = np.diff(bounds)
        self._table("tokens", {
            "doc": np.repeat(np.arange(len(size)), size), "pos": np.arange(len(ids)), "id": ids.astype(np.int32),
        })
        found = dict(self._db.execute(_DECODE).fetchall())
        return [bytes.fromhex(found.get(i, "")) for i in range(len(size))]


@lru_cache(maxsize=2)
def sql_encoder(path: str) -> SqlEncoder:
    """One encoder per file and worker process."""
    return SqlEncoder(path)


def encode_round_trip(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and describe both.

    One row per document: doc_id, n_tokens, ids_sha256 (of the decimal ids
    joined by commas) and decoded_sha256 (of the decoded bytes). A null text
    counts as empty. Other columns are ignored.
    """
    path = ranks or tokenizer_path("byte_bpe_multi_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = sql_encoder(path)
        for part in (p for b in batches for p in text_slices(b)):
            ids, bounds = coder.encode(part.column("text"))
            texts = coder.decode(ids, bounds)
            listed = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in listed]),
                 pa.array([hashlib.sha256(x).hexdigest() for x in texts])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded with the multilingual vocabulary and decoded again."""
    return encode_round_trip(spark.read.parquet(table_path(tables, "documents")))
