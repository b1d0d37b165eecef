"""Byte-level BPE encoding and decoding of whole texts through a table of distinct words.

Natural text repeats its words. A slice of the documents is cut at the spaces
before words, each distinct word is encoded once, and the ids are joined back by
position; ids turn into text again through a table of the bytes of each id.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ludometrics.llm.common import batch_of, id_and_text, text_slices

#: How byte-level BPE cuts text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space that no word follows: here the text cannot be cut at every space.
LOOSE_SPACE = r" ([\s\x0B\x1C-\x1F\x{85}\p{Z}]|$)"
#: Longer words go to the tokenizers library, whose time does not grow with the square of the length.
LONG_WORD = 500

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, mapped to the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTableEncoder:
    """Encodes Arrow arrays of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        pieces = {i: bytes(letters[c] for c in p) for p, i in spec["model"]["vocab"].items() if p not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks={p: i for i, p in pieces.items()}, special_tokens={})
        pieces |= {i: t.encode() for t, i in self.special.items()}
        self.pieces = pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary())
        self.sizes = np.array([len(pieces.get(i, b"")) for i in range(len(self.pieces))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one more entry than texts)."""
        apart = pc.or_(pc.match_substring_regex(texts, LOOSE_SPACE), pc.match_substring_regex(texts, rf"[^ ]{{{LONG_WORD}}}"))
        for token in self.special:
            apart = pc.or_(apart, pc.match_substring(texts, token))
        plain = pc.split_pattern(pc.if_else(apart, "", texts), " ")
        words, starts = plain.flatten(), np.asarray(plain.offsets) - plain.offsets[0].as_py()
        first = np.zeros(len(words), bool)
        first[starts[:-1]] = True
        words = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " "), words, "").dictionary_encode()
        ids, at = self._table(words.dictionary)
        ids, ends = gather(ids, at, np.asarray(words.indices))
        bounds = ends[starts]
        if not pc.any(apart).as_py():
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(np.asarray(apart)):
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts).astype(np.uint32), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def _table(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words. Words after a space are cut apart again wherever they stand, so one call takes them all."""
        spaced = np.asarray(pc.starts_with(words, " "))
        sizes = np.asarray(pc.binary_length(words)).astype(np.int64)
        run = words.filter(pa.array(spaced))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(run)], pa.int32()), run), "")[0].as_py()
        ids = self.words.encode_to_numpy(joined, disallowed_special=())
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        at = np.searchsorted(ends, np.concatenate([[0], np.cumsum(sizes[spaced])]))
        count = np.zeros(len(words), np.int64)
        count[spaced] = np.diff(at)
        heads = [np.array(self.words.encode_ordinary(w), np.uint32) for w in words.filter(pa.array(~spaced)).to_pylist()]
        count[~spaced] = [len(h) for h in heads]
        start = np.zeros(len(words), np.int64)
        start[spaced] = at[:-1]
        start[~spaced] = len(ids) + np.cumsum([0, *(len(h) for h in heads)])[:-1]
        return np.concatenate([ids, *heads]).astype(np.uint32), np.stack([start, count])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts again, as ``Tokenizer.decode(ids, skip_special_tokens=False)`` gives them."""
        pieces = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), self.pieces.take(pa.array(ids)).cast(pa.large_binary()))
        return [b.decode("utf-8", "replace") for b in pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()]


def gather(values: np.ndarray, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the run of values of each row; ``at`` holds starts and counts. Also where each run ends, from 0."""
    count = at[1][rows]
    ends = np.concatenate([[0], np.cumsum(count)])
    return values[np.repeat(at[0][rows] - ends[:-1], count) + np.arange(ends[-1])], ends


@lru_cache(maxsize=2)
def encoder(path: str) -> WordTableEncoder:
    """One encoder for each worker process."""
    return WordTableEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library
    on every worker. A null text counts as empty (no ids); repeated rows each
    give a row; an empty table gives none.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
        for batch in text_slices(batches):
            ids, bounds = bpe.encode(batch.column("text"))
            shown = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(ids).cast(pa.large_string()))
            yield batch_of(
                schema, doc_id=batch.column("doc_id"), n_tokens=np.diff(bounds),
                ids_sha256=[hashlib.sha256(s.encode()).hexdigest() for s in pc.binary_join(shown, pa.scalar(",", pa.large_string())).to_pylist()],
                decoded_sha256=[hashlib.sha256(t.encode()).hexdigest() for t in bpe.decode(ids, bounds)],
            )

    return id_and_text(docs).mapInArrow(encode, ENCODED_SCHEMA)
