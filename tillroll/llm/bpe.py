"""BPE encoding and decoding of whole tables by a pair occurrence index.

All distinct words of a batch lie in one array of symbols. An index maps every
mergeable pair to all its positions; the active merge ranks are applied in
ascending order, each to all of its positions at once, and only the lists of
the neighbouring pairs change. Ascending order over the whole array gives every
word the result of merging it alone, because a merge only ever creates pairs of
higher rank.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tillroll.llm.common import read_texts, slices, tokenizer_path
from tillroll.llm.tokens import PieceTable, ragged

_PAIR = 1 << 20
# Characters that every Unicode version sees alike: Latin, Cyrillic, kana, common ideographs, Hangul and punctuation.
# Pieces with others are cut by the tokenizers library, whose Unicode tables may be older or newer than Python's.
_UNSETTLED = regex.compile("[^\x00-\u024f\u0400-\u0481\u2010-\u2027\u20ac\u3041-\u3093\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class PairIndexBpe:
    """A word BPE vocabulary (ranked merges, word-end suffix) read from a tokenizer file.

    Texts are put into NFC and lower case; special tokens in a text become
    their ids, as the file declares.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_or_end = regex.compile(pattern + "|\n")
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.splitter = Split(Regex(pattern), "removed", invert=True)
        chars, end = byte_characters(), model["end_of_word_suffix"]
        self.inner = np.array([vocab[c] for c in chars], np.int32)
        self.last = np.array([vocab[c + end] for c in chars], np.int32)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left, right, made = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in merges), strict=True))
        self.left, self.right, self.made = left, right, made
        keys = left * _PAIR + right
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        self.tokens = pa.array([t for t, _ in sorted([*vocab.items(), *self.special.items()], key=lambda x: x[1])])

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of each pair (a, b); -1 where the pair never merges."""
        key = a.astype(np.int64) * _PAIR + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((a >= 0) & (b >= 0) & (self.keys[at] == key), self.rank_of[at], -1)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply all merges to words separated by -1; merged-away places become -2."""
        n = len(symbols)
        sym = np.append(symbols, -1).astype(np.int64)
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        index: defaultdict[int, list[int]] = defaultdict(list)
        first = self.ranks(sym[:-1], sym[1:])
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0) :]
        names, starts = np.unique(first[order], return_index=True)
        for rank, places in zip(names.tolist(), np.split(order, starts[1:]), strict=True) if len(names) else ():
            index[rank] = places.tolist()
        active = list(index)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            a, b = self.left[rank], self.right[rank]
            at = np.array(index.pop(rank))
            at = at[(sym[at] == a) & (sym[after[at]] == b)]
            if a == b:
                at = _apart(np.unique(at), after)
            gone = after[at]
            sym[at], sym[gone] = self.made[rank], -2
            following = after[gone]
            after[at] = following
            before[following] = at
            ahead = before[at]
            starts = np.concatenate([ahead[ahead >= 0], at])
            new = self.ranks(sym[starts], sym[after[starts]])
            live = new >= 0
            for r, p in zip(new[live].tolist(), starts[live].tolist(), strict=True):
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(p)
        return sym[:-1]

    def _plain(self, pieces: list[str]) -> list[str]:
        text = "\n".join([*pieces, ""])
        return self.word_or_end.findall(unicodedata.normalize("NFC", text).lower())

    def _words(self, pieces: list[str]) -> list[str | int]:
        """The words of all pieces, each piece closed by a line feed; special tokens as their ids."""
        odd = [i for i, p in enumerate(pieces) if not p.isascii() and _UNSETTLED.search(p) or "<|" in p]
        out: list[str | int] = []
        start = 0
        for i in odd:
            out += self._plain(pieces[start:i]) if start < i else []
            for part in self.cut.split(pieces[i]):
                if part in self.special:
                    out.append(self.special[part])
                elif part:
                    out += [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))]
            out.append("\n")
            start = i + 1
        return out + (self._plain(pieces[start:]) if start < len(pieces) else [])

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without white space, one after the other, and the count of each."""
        words = self._words(pieces)
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        closing = numbers["\n"]
        raw = np.frombuffer("\0".join([w if isinstance(w, str) else "." for w in numbers] + [""]).encode(), np.uint8)
        # A NUL inside a word is a word of its own kind, so ends are counted, not searched, where one occurs.
        if any("\0" in w for w in numbers if isinstance(w, str)):
            lengths = np.fromiter((len(w.encode()) if isinstance(w, str) else 1 for w in numbers), np.int64, len(numbers))
            ends = np.cumsum(lengths + 1) - 1
        else:
            ends = np.flatnonzero(raw == 0)
            lengths = np.diff(ends, prepend=-1) - 1
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        symbols[ends] = -1
        for w, i in numbers.items():
            if isinstance(w, int):
                symbols[ends[i] - 1] = w
        merged = self.merge(symbols)
        kept = merged >= 0
        upto = np.concatenate([[0], np.cumsum(kept)])
        start, count = upto[ends - lengths], upto[ends] - upto[ends - lengths]
        count[closing] = 0
        each = count[codes]
        total = np.concatenate([[0], np.cumsum(each)])
        return ragged(merged[kept].astype(np.int32), start[codes], each), np.diff(total[np.flatnonzero(codes == closing)], prepend=0)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list of ids, joined by one space."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(tokens, " ")


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping places of a pair of equal symbols, every other one from the left."""
    kept, taken = [], -1
    for p, q in zip(at.tolist(), after[at].tolist(), strict=True):
        if p != taken:
            kept.append(p)
            taken = q
    return np.array(kept, np.int64)


@lru_cache(maxsize=1)
def load_bpe(path: str) -> PairIndexBpe:
    return PairIndexBpe(path)


@lru_cache(maxsize=1)
def piece_table(path: str) -> PieceTable:
    """The Python worker's table of encoded pieces, kept from one task to the next."""
    return PieceTable(load_bpe(path).encode)


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, text) to (doc_id, ids): the token ids of every whole text.

    A null or empty text gives an empty list. Repeated rows stay repeated; other
    columns are not carried.
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(path)
        for batch in batches:
            for part in slices(batch):
                ids, counts = table.texts(part.column(1).to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add column ``decoded`` to (doc_id, ids): the text of every list of ids, special tokens included."""
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            ids = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), ids.flatten())
            yield _with(batch, "decoded", load_bpe(path).decode(ids))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of ids and decoded text."""
    coded = decode_ids(encode_texts(read_texts(spark, tables_dir)))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
