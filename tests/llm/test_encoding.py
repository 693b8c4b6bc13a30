"""The piece-wise encoder gives the ids of the whole text."""

import pyarrow as pa
from tokenizers import Tokenizer

from erpscope.llm import encoding


def test_same_ids_when_no_more_pieces_are_remembered(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED", 3)
    path = encoding.tokenizer_path("byte_bpe_50k.json")
    encoding.library_encoder.cache_clear()
    encode, whole = encoding.library_encoder(path), Tokenizer.from_file(path)
    batches = [["one two three", "four  five"], ["six two, seven", None, "six"], ["", "one eight six\n\nnine"], ["six ten"]]
    for texts in batches:
        ids, bounds = encode(pa.array(texts, pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert found == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoding.library_encoder.cache_clear()
    assert len(encode._place) < 12  # later pieces were dropped again
