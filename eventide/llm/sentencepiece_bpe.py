"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A batch of distinct words becomes one flat array of symbols. In every round each word finds
its best-ranked adjacent pair and merges it, all words at once; the arrays are compacted, and
words without a pair left drop out. The ids are those of the sentencepiece library for BPE
models with the identity normaliser, a dummy prefix and byte fallback.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from eventide.llm.common import id_and_text, slices

SPACE = "▁"
#: Merges never cross from another character to a space mark, so these parts are independent.
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_NO_RANK = np.int64(1 << 40)
#: Words remembered by a task between batches.
CACHED_WORDS = 1 << 17


class BpeModel:
    """The pieces of a model file and the table of pairs that merge."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        spec, trainer = proto.normalizer_spec, proto.trainer_spec
        if (
            trainer.model_type != trainer.BPE
            or not trainer.byte_fallback
            or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces
            or not spec.add_dummy_prefix
        ):
            raise ValueError(f"{path}: only BPE models with byte fallback, identity normaliser and dummy prefix are supported")
        self.pieces = [p.piece for p in proto.pieces]
        kinds = [p.type for p in proto.pieces]
        self.eos = self.pieces.index("</s>")
        self.kinds = kinds
        self.byte_ids = np.zeros(256, np.int64)
        self.octets = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for i, kind in enumerate(kinds):
            if kind == _BYTE:
                value = int(self.pieces[i][3:5], 16)
                self.byte_ids[value] = i
                self.octets[i] = bytes([min(value, 0xFE)])
            elif kind == _CONTROL:
                self.octets[i] = b"\xff"
            elif kind == _UNKNOWN:
                self.octets[i] = " ⁇ ".encode()
        ids = {p: i for i, (p, kind) in enumerate(zip(self.pieces, kinds, strict=True)) if kind == _NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError(f"{path}: a piece holds a space mark after another character")
        self.chars = {p: i for p, i in ids.items() if len(p) == 1}
        self._pair_table(ids, np.array([p.score for p in proto.pieces], np.float32))
        self.words: dict[str, bytes] = {}

    def _pair_table(self, ids: dict[str, int], scores: np.ndarray) -> None:
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        keys, merged = [], []
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(i)
        order = np.argsort(keys)
        self.pair_keys = np.array(keys, np.int64)[order]
        self.pair_merged = np.array(merged, np.int64)[order]
        self.pair_ranks = rank[self.pair_merged]
        # A merge is settled if no pair that it can bring about ranks as high as itself: then all
        # its places in a word can merge in one round.
        best = np.full(len(self.pieces), _NO_RANK)
        np.minimum.at(best, self.pair_keys >> 32, self.pair_ranks)
        np.minimum.at(best, self.pair_keys & 0xFFFFFFFF, self.pair_ranks)
        self.settled = best > rank

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), self.pair_keys.size - 1)
        hit = (self.pair_keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(hit, self.pair_ranks[at], _NO_RANK), self.pair_merged[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers; a word has space marks at its start only."""
        lengths = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, at = np.unique(codes, return_inverse=True)
        # Unknown characters are negative: they never merge and end as bytes.
        symbols = np.array([self.chars.get(chr(c), -1 - int(c)) for c in distinct], np.int64)[at]
        word = np.repeat(np.arange(len(words)), lengths)
        done_word, done_symbol = [], []
        rank, merged = self._ranked(symbols, word)
        while symbols.size:
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, word.size])
            active = np.repeat(best < _NO_RANK, sizes)
            if not active.all():
                done_word.append(word[~active])
                done_symbol.append(symbols[~active])
                symbols, word, rank, merged = symbols[active], word[active], rank[active], merged[active]
                keep = best < _NO_RANK
                best, sizes = best[keep], sizes[keep]
                if not symbols.size:
                    break
            place = np.flatnonzero(rank == np.repeat(best, sizes))
            first = np.r_[True, word[place[1:]] != word[place[:-1]]]
            # Of overlapping places the leftmost merges, then every second one.
            run = np.flatnonzero(np.r_[True, place[1:] != place[:-1] + 1])
            even = (np.arange(place.size) - np.repeat(run, np.diff(np.r_[run, place.size]))) % 2 == 0
            # Places of one rank can differ in the piece they make; only those of the first count.
            leader = merged[place[first]][np.cumsum(first) - 1]
            place = place[first | (even & self.settled[leader] & (merged[place] == leader))]
            symbols[place] = merged[place]
            keep = np.ones(symbols.size, bool)
            keep[place + 1] = False
            touched = np.zeros(symbols.size, bool)
            touched[place] = True
            touched[np.maximum(place - 1, 0)] = True
            before = place - 2
            touched[before[before >= 0]] = True
            symbols, word, rank, merged, touched = (x[keep] for x in (symbols, word, rank, merged, touched))
            again = np.flatnonzero(touched)
            rank[again], merged[again] = self._ranked(symbols, word, again)
        return self._finish(len(words), done_word, done_symbol)

    def _ranked(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray | None = None):
        at = np.arange(symbols.size) if at is None else at
        right = np.minimum(at + 1, symbols.size - 1)
        rank, merged = self._rank(symbols[at], symbols[right])
        return np.where((right > at) & (word[at] == word[right]), rank, _NO_RANK), merged

    def _finish(self, count: int, done_word: list, done_symbol: list) -> list[bytes]:
        word = np.concatenate([np.zeros(0, np.int64), *done_word])
        symbols = np.concatenate([np.zeros(0, np.int64), *done_symbol])
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        unknown = symbols < 0
        if unknown.any():
            distinct, at = np.unique(symbols[unknown], return_inverse=True)
            octets = [self.byte_ids[list(chr(-1 - c).encode("utf-8", "surrogatepass"))] for c in distinct]
            sizes = np.ones(symbols.size, np.int64)
            sizes[unknown] = np.array([o.size for o in octets])[at]
            word, symbols = np.repeat(word, sizes), np.repeat(symbols, sizes)
            symbols[symbols < 0] = np.concatenate([octets[i] for i in at])
        ends = 4 * np.searchsorted(word, np.arange(count), side="right")
        flat = symbols.astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode_batch(self, texts: list[str], eos: bool) -> list[np.ndarray]:
        """The ids of each text, with an end id if ``eos``; an empty text has no other id."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list(set().union(*split).difference(self.words))
        self.words.update(zip(new, self.encode_words(new), strict=True) if new else ())
        end = np.array([self.eos] if eos else [], "<i4").tobytes()
        return [np.frombuffer(b"".join([*map(self.words.__getitem__, words), end]), "<i4") for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids: bytes are joined, each invalid one becomes U+FFFD, the prefix goes."""
        text = b"".join(map(self.octets.__getitem__, ids)).decode("utf-8", "each_byte")
        first = next((i for i in ids if self.kinds[i] != _CONTROL), self.eos)
        return text[self.pieces[first].startswith(SPACE) :]


#: One U+FFFD for every byte that belongs to no character; FF stands for a control piece, which has no text.
codecs.register_error("each_byte", lambda err: ("" if err.object[err.start] == 0xFF else "\ufffd", err.start + 1))


@cache
def load_model(path: str) -> BpeModel:
    """One model a process; tasks of the same worker share it and its cache of words."""
    return BpeModel(path)


def encode(docs: DataFrame, model_path: str, eos: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded``, the text that the ids stand for.

    ``model_path`` is a file that every executor has at the same place. A null text counts as
    empty: it has the end id alone, or no id without ``eos``, and decodes to an empty text.
    """
    rows = id_and_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in slices(batches, 256):
            ids = model.encode_batch(batch.column(1).to_pylist(), eos)
            offsets = np.cumsum([0, *map(len, ids)])
            flat = pa.array(np.concatenate(ids), pa.int32()) if ids else pa.array([], pa.int32())
            decoded = pa.array([model.decode(i.tolist()) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat), decoded],
                names=["doc_id", "ids", "decoded"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
