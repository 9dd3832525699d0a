"""Encode texts into sentence pieces and decode them, over a SentencePiece BPE vocabulary.

No piece goes on after a space, so a text falls apart into words. Each distinct
word of a task is encoded once: the symbols of all new words lie in one flat
array, and each round merges, in every word at once, the leftmost pair of best
rank, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hostgauge.llm.distinct import Numbers
from hostgauge.llm.tables import bounded

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
LONG_WORD = 200
MODEL = "piece_bpe_32k.model"

codecs.register_error("byte_by_byte", lambda error: ("�", error.start + 1))


class PieceCodec:
    """The vocabulary of one model file, with the words encoded so far."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.zeros(256, np.int32)
        self.surface: list[bytes] = []
        self.decimal = [str(i).encode() for i in range(size)]
        mergeable = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.surface.append(" ⁇ ".encode() if model.is_unknown(i) else b"")
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                mergeable[piece] = i
        self.opens_word = {i for piece, i in mergeable.items() if piece[0] == SPACE}
        self.silent = {i for i in range(size) if model.is_control(i)}
        self.size = size
        # Characters that occur only inside longer pieces get symbols past the vocabulary.
        self.symbol = dict(mergeable)
        for piece in mergeable:
            for char in piece:
                self.symbol.setdefault(char, len(self.symbol) + size)
        scores = {p: -model.get_score(i) for p, i in mergeable.items() if len(p) > 1}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        rows = sorted(
            (self.symbol[p[:cut]] << 32 | self.symbol[p[cut:]], ranks[score], mergeable[p])
            for p, score in scores.items()
            for cut in range(1, len(p))
            if p[:cut] in self.symbol and p[cut:] in self.symbol
        )
        self.pairs, self.rank, self.merged = (np.array(c, np.int64) for c in zip(*rows, strict=True))
        self.none = len(ranks)
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair of symbols; rank `none` where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.rank[at], self.none), self.merged[at]

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges for one long word, from a heap of its pairs."""
        symbols = symbols.copy()
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        rank, result = self._look_up(symbols[:-1], symbols[1:])
        symbols = symbols.tolist()
        heap = [(r, i, symbols[i], symbols[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), result.tolist(), strict=True)) if r < self.none]
        heapq.heapify(heap)
        known: dict[tuple[int, int], tuple[int, int]] = {}
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a < 0 or b >= n:
                    continue
                pair = (symbols[a], symbols[b])
                if pair not in known:
                    known[pair] = tuple(int(x[0]) for x in self._look_up(np.array([pair[0]]), np.array([pair[1]])))
                if known[pair][0] < self.none:
                    heapq.heappush(heap, (known[pair][0], a, *pair, known[pair][1]))
        return np.array([s for s in symbols if s >= 0], np.int64)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over flat symbols; `word` numbers each symbol's word, in order."""
        done = []
        while len(symbols):
            rank, result = self._look_up(symbols[:-1], symbols[1:])
            rank = np.append(np.where(word[:-1] == word[1:], rank, self.none), self.none)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(np.append(starts, len(word)))
            # The leftmost pair of least rank is the least of (rank, position).
            best = np.minimum.reduceat(rank * len(word) + np.arange(len(word)), starts)
            open_ = best < self.none * len(word)
            left = best[open_] % len(word)
            symbols[left] = result[left]
            stays = np.ones(len(word), bool)
            stays[left + 1] = False
            open_symbols = np.repeat(open_, lengths)
            done.append((symbols[~open_symbols], word[~open_symbols]))
            stays &= open_symbols
            symbols, word = symbols[stays], word[stays]
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words on end, and how many each has."""
        lengths = np.array([len(w) for w in words])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, place = np.unique(chars, return_inverse=True)
        # A character outside the vocabulary stands as its negated code point less one.
        known = np.array([self.symbol.get(chr(c), -int(c) - 1) for c in distinct], np.int64)
        symbols, word = known[place], np.repeat(np.arange(len(words)), lengths)
        long = np.flatnonzero(lengths > LONG_WORD)
        ends = np.cumsum(lengths)
        parts = [(m := self._merge_long(symbols[ends[i] - lengths[i] : ends[i]]), np.full(len(m), i)) for i in long]
        short = lengths[word] <= LONG_WORD
        if short.any():
            parts.append(self._merge(symbols[short], word[short]))
        symbols, word = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        return self._bytes_for_unknown(symbols, word, len(words))

    def _bytes_for_unknown(self, symbols: np.ndarray, word: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        strange = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if len(strange):
            names = {i: s for s, i in self.symbol.items() if i >= self.size}
            spelled = {s: (names[s] if s >= 0 else chr(-s - 1)).encode("utf-8", "replace") for s in set(symbols[strange].tolist())}
            widths = np.ones(len(symbols), np.int64)
            widths[strange] = [len(spelled[s]) for s in symbols[strange].tolist()]
            first = np.cumsum(widths) - widths
            raw = np.frombuffer(b"".join(spelled[s] for s in symbols[strange].tolist()), np.uint8)
            is_byte = np.repeat(np.isin(np.arange(len(symbols)), strange), widths)
            word = np.repeat(word, widths)
            plain = np.setdiff1d(np.arange(len(symbols)), strange)
            out = np.empty(len(word), np.int64)
            out[first[plain]] = symbols[plain]
            out[is_byte] = self.byte_ids[raw]
            symbols = out
        return symbols.astype(np.int32), np.bincount(word, minlength=count)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts on end, and the n + 1 bounds of each text's part."""
        if self.numbers.full():
            self._forget()
        number, codes, ends = self.numbers.__getitem__, [], [0]
        for text in texts:
            if text:
                if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
                    words = [w[1:] for w in WORD.findall(SPACE + text.replace(" ", SPACE))]
                else:
                    words = text.split(" ")
                codes.extend(map(number, words))
            ends.append(len(codes))
        if new := self.numbers.take_new():
            ids, lengths = self._encode_words([SPACE + w for w in new])
            self.ids = np.concatenate((self.ids, ids))
            self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(lengths)))
        codes = np.array(codes, np.int64)
        first, count = self.bounds[codes], self.bounds[codes + 1] - self.bounds[codes]
        total = np.concatenate(([0], np.cumsum(count)))
        place = np.arange(total[-1]) + np.repeat(first - total[:-1], count)
        return self.ids[place], total[ends]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become U+FFFD each."""
        text = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if i not in self.silent), None)
        return text[first in self.opens_word :].decode("utf-8", "byte_by_byte")


@cache
def codec(path: str) -> PieceCodec:
    """One codec per Python process and model file."""
    return PieceCodec(path)


def encode_texts(documents: DataFrame, model: str, keep: list[str]) -> DataFrame:
    """Columns `keep` and the piece ids of `text` as the array token_ids; a null text has none.

    A column already called token_ids gives way to the new one.
    """
    keep = [k for k in keep if k != "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            ids, bounds = codec(model).encode(batch.column("text").to_pylist())
            lists = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(ids)).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), lists], names=[*keep, "token_ids"])

    kinds = [f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in keep]
    columns = dict.fromkeys([*keep, "text"])
    return documents.select(*columns).mapInArrow(run, ", ".join([*kinds, "token_ids array<int>"]))


def decode_ids(encoded: DataFrame, model: str, keep: list[str]) -> DataFrame:
    """Columns `keep` and the decoded text of token_ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(model).decode(ids.as_py() or []) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(texts, pa.string())], names=[*keep, "text"])

    kinds = [f"`{k}` {encoded.schema[k].dataType.simpleString()}" for k in keep]
    return encoded.select(*keep, "token_ids").mapInArrow(run, ", ".join([*kinds, "text string"]))


def round_trips(documents: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """Digests of each text's ids and of the text they decode to, without keeping either."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in bounded(batches):
            ids, bounds = pieces.encode(batch.column("text").to_pylist())
            digests = []
            for a, b in zip(bounds, bounds[1:], strict=False):
                one = ids[a:b].tolist()
                digests.append((sha(b",".join(map(pieces.decimal.__getitem__, one))), sha(pieces.decode(one).encode())))
            of_ids, of_text = zip(*digests, strict=True)
            columns = [batch.column(key), pa.array(np.diff(bounds)), pa.array(of_ids), pa.array(of_text)]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and digests of ids and decoded text of every document."""
    return round_trips(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
