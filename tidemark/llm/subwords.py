"""Token ids of merge-type sentencepiece vocabularies, and the texts back from them.

The characters of a text are its first symbols.  Adjacent symbols that together are a
piece of the vocabulary stand on an agenda; the pair with the best score, of equal ones
the leftmost, becomes one symbol and its neighbours form new pairs, until none is left.

Two characters that follow each other in no piece never become part of one symbol.  Texts
are cut there, equal segments of a batch are merged once, and short ones side by side in
arrays, each with a row of its own as agenda.  The library encodes the same batches, and
every text tells whether both agree.
"""

from __future__ import annotations

import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textscan import Rolling, mix, pieces

SPACE = "▁"
#: Longest segments, by size in characters, that are merged side by side; longer ones have a heap each.
SIZES = (1, 2, 4, 6, 8, 12, 16, 32, 64)
#: Symbols in the arrays that are merged at once.
ARRAY_SYMBOLS = 1 << 20
_NONE = np.iinfo(np.int32).max
_CODES = 0x110000


class Vocabulary:
    """The pieces of a sentencepiece model and which symbols merge into them.

    A symbol is the id of a piece or, for characters that are no piece, their code point
    beyond all ids.  Needs a model of the merge type whose unknown characters become bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.processor = model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        ids = range(self.size)
        self.bytes = np.array([i for i in ids if model.is_byte(i)])
        if len(self.bytes) != 256 or any(model.is_unused(i) for i in ids):
            raise ValueError(f"needs a vocabulary with 256 byte pieces and no unused ones: {path}")
        known = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        symbol = lambda text: known.get(text, self.size + ord(text) if len(text) == 1 else None)
        _, ranks = np.unique([-model.get_score(i) for i in ids], return_inverse=True)
        self.merges = {}
        for piece, i in known.items():
            for k in range(1, len(piece)):
                left, right = symbol(piece[:k]), symbol(piece[k:])
                if left is not None and right is not None:
                    self.merges[left * (self.size + _CODES) + right] = (int(ranks[i]), i)
        self.pairs = np.array(sorted(self.merges), dtype=np.int64)
        self.ranks, self.into = np.array([self.merges[k] for k in self.pairs.tolist()], dtype=np.int64).reshape(-1, 2).T
        self.alone = np.arange(self.size, self.size + _CODES)
        for piece, i in known.items():
            if len(piece) == 1:
                self.alone[ord(piece)] = i
        # Characters of longer pieces by number, 0 for all others, and which may follow each other within a symbol.
        letters = [ord(c) for c in sorted({c for piece in known if len(piece) > 1 for c in piece})]
        self.numbers = np.zeros(_CODES, dtype=np.int32)
        self.numbers[letters] = np.arange(1, len(letters) + 1)
        self.symbols = np.append(-1, self.alone[letters])
        self.joins = np.zeros((len(self.symbols),) * 2, dtype=bool)
        for piece in filter(lambda piece: len(piece) > 1, known):
            at = self.numbers[[ord(c) for c in piece]]
            self.joins[at[:-1], at[1:]] = True
        self.first = self._pair(self.symbols[:, None], self.symbols)
        texts = [b"" if model.is_control(i) else b" \xe2\x81\x87 " if model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in enumerate(self.bytes):
            texts[i] = bytes([value])
        self.text_ends = np.cumsum([0, *map(len, texts)])
        self.text_bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that two symbols make; below zero are no symbols."""
        keys = np.where((left < 0) | (right < 0), -1, left * (self.size + _CODES) + right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NONE).astype(np.int32), self.into[at]

    def merged_rows(self, letters: np.ndarray) -> np.ndarray:
        """The merged symbols of every row of letters, by number; both ends are empty places (0 there, then -1)."""
        rows, width = letters.shape
        symbols = self.symbols[letters]
        after, before = (np.tile(np.arange(width, dtype=np.int32) + np.int32(step), (rows, 1)) for step in (1, -1))
        agenda, into = np.full((rows, width), _NONE, dtype=np.int32), np.zeros((rows, width), dtype=np.int64)
        agenda[:, :-1], into[:, :-1] = (table[letters[:, :-1], letters[:, 1:]] for table in self.first)
        left = np.arange(rows)
        while True:
            at = agenda[left].argmin(axis=1)
            some = agenda[left, at] < _NONE
            left, at = left[some], at[some]
            if not len(left):
                return symbols
            gone = after[left, at]
            next_one, last = after[left, gone], before[left, at]
            symbols[left, at], symbols[left, gone], agenda[left, gone] = into[left, at], -1, _NONE
            after[left, at], before[left, next_one] = next_one, at
            for a, b in ((at, next_one), (last, at)):
                agenda[left, a], into[left, a] = self._pair(symbols[left, a], symbols[left, b])

    def merged(self, symbols: list[int]) -> list[int]:
        """Merge one run of symbols, however long."""
        width, merges, n = self.size + _CODES, self.merges, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(a: int, b: int):
            found = merges.get(symbols[a] * width + symbols[b]) if a >= 0 and b < n else None
            return found and (found[0], a, b, symbols[a], symbols[b], found[1])

        agenda = [x for x in (pair(i, i + 1) for i in range(n - 1)) if x]
        heapify(agenda)
        while agenda:
            _, a, b, left, right, piece = heappop(agenda)
            if symbols[a] != left or symbols[b] != right or after[a] != b:
                continue
            symbols[a], symbols[b], after[a] = piece, -1, after[b]
            if after[a] < n:
                before[after[a]] = a
            for new in (pair(a, after[a]), pair(before[a], a)):
                if new:
                    heappush(agenda, new)
        return [x for x in symbols if x >= 0]

    def _segments(self, symbols: np.ndarray, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbols of all segments in turn, and how many each has."""
        owners, found = [np.flatnonzero(sizes == 1)], [symbols[starts[sizes == 1]]]
        for least, size in zip(SIZES, SIZES[1:]):
            fits, step = np.flatnonzero((sizes > least) & (sizes <= size)), ARRAY_SYMBOLS // size
            places = np.arange(-1, size + 1)
            for own in (fits[k:k + step] for k in range(0, len(fits), step)):
                inside = (places >= 0) & (places < sizes[own, None])
                rows = self.merged_rows(np.where(inside, letters[np.where(inside, starts[own, None] + places, 0)], 0))
                row, at = np.nonzero(rows >= 0)
                found.append(rows[row, at])
                owners.append(own[row])
        for i in np.flatnonzero(sizes > SIZES[-1]).tolist():
            found.append(np.array(self.merged(symbols[starts[i]:starts[i] + sizes[i]].tolist()), dtype=np.int64))
            owners.append(np.full(len(found[-1]), i))
        owner = np.concatenate(owners)
        return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def _with_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, bytes for characters without a piece, and how many ids each has."""
        code = symbols - self.size
        count = np.where(code < 0, 1, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        ids = np.repeat(symbols, count)
        other = np.flatnonzero(ids >= self.size)
        code, size = ids[other] - self.size, np.repeat(count, count)[other]
        place = other - np.repeat(np.cumsum(count) - count, count)[other]
        first = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size] | code >> 6 * (size - 1)
        ids[other] = self.bytes[np.where(place == 0, first, 0x80 | code >> 6 * (size - 1 - place) & 0x3F)]
        return ids, count

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and where each text's begin and end."""
        texts = [self.processor.normalize(t) for t in texts]
        edges = np.cumsum([0, *map(len, texts)])
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        if not len(codes):
            return codes, edges
        letter, symbols = self.numbers[codes], self.alone[codes]
        new = np.ones(len(codes), dtype=bool)
        new[1:] = ~self.joins[letter[:-1], letter[1:]]
        new[edges[:-1][np.diff(edges) > 0]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(codes))
        which, hashes = pd.factorize(Rolling(mix(codes.astype(np.uint64) + np.uint64(1)))(starts, ends))
        first = np.zeros(len(hashes), dtype=np.int64)
        first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
        merged, count = self._segments(symbols, letter, starts[first], (ends - starts)[first])
        ids, width = self._with_bytes(merged)
        count = np.diff(np.concatenate(([0], np.cumsum(width)))[np.concatenate(([0], np.cumsum(count)))])
        begin, own = (np.cumsum(count) - count)[which], count[which]
        total = np.cumsum(own)
        flat = ids[np.repeat(begin - total + own, own) + np.arange(total[-1])]
        return flat, np.concatenate(([0], total))[np.searchsorted(starts, edges)]

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[str]:
        """The text of each stretch of ids; bytes that are no characters become replacement characters."""
        begin, size = self.text_ends[ids], self.text_ends[ids + 1] - self.text_ends[ids]
        total = np.concatenate(([0], np.cumsum(size)))
        data = self.text_bytes[np.repeat(begin - total[:-1], size) + np.arange(total[-1])].tobytes()
        bounds = total[edges].tolist()
        texts = [data[a:b].decode(errors="replace") for a, b in zip(bounds, bounds[1:])]
        # The space that encoding puts before a text goes.
        return [t[1:] if t[:1] == " " else t for t in texts] if self.processor.normalize("a") != "a" else texts


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _encoded(path: str):
    def encoded(batches):
        vocabulary = _vocabulary(path)
        for batch in pieces(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids, edges = vocabulary.encode(texts)
            decoded = vocabulary.decode(ids, edges)
            bounds, own = edges.tolist(), ids.tolist()
            theirs = vocabulary.processor.encode(texts, num_threads=1)
            agrees = [x == own[a:b] and vocabulary.processor.decode(x) == text for x, a, b, text in zip(theirs, bounds, bounds[1:], decoded)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32())), pa.array(decoded, pa.string()),
                 pa.array(agrees, pa.bool_())], ["doc_id", "ids", "decoded", "agrees"])

    return encoded


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """The token ids of each text and the text decoded from them.

    ``model_file`` is a sentencepiece model of the merge type with byte pieces, at the same
    path on all machines.  Returns ``doc_id``, ``ids``, ``decoded`` and ``agrees``: whether
    the sentencepiece library encodes the text to the same ids and these to the same text.
    A null or empty text has no ids; repeated rows stay; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _encoded(model_file), "doc_id long, ids array<int>, decoded string, agrees boolean")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
