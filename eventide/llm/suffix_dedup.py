"""Removes long byte strings that occur more than once in the corpus.

The suffixes of all texts are sorted into buckets as deep as the wanted length, and what
shares a bucket there is a repeat. Buckets of 1-byte grams are refined by the bucket
identifiers of later offsets: the bucket of 2n bytes is named by those of the n bytes at the
offset and at n further on, and each round reuses the names of the one before. Names are
hashes, so equal strings have equal names in every task without a sort over all tasks.

Only few offsets take part in shuffles. In every window of the wanted length one gram is the
anchor, chosen by its name; neighbouring windows with one anchor form a run. Windows can only
be equal if their anchors are, so a run whose anchor is unique is settled at once. A run that
occurs twice as a whole is settled too. What is left, the runs at the ends of repeated
passages, is refined window by window, in one task for each anchor, or, where too many
different runs share an anchor, by a shuffle of the windows' names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import id_and_text, slices, stage, utf8, with_text

LENGTH = 400
GRAM = 64
#: Different runs with one anchor that one task compares; those of busier anchors are spread.
ANCHOR_RUNS = 1000
#: Windows that a task compares at once.
TASK_WINDOWS = 4_000_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _refine(names: np.ndarray, offset: int) -> np.ndarray:
    """Bucket names one round deeper: by the bucket here and the one at ``offset``."""
    deeper = names[:-offset] * _A
    later = names[offset:] * _B
    later ^= later >> np.uint64(29)
    deeper += later
    deeper ^= deeper >> np.uint64(32)
    return deeper


def window_names(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket names of every gram and of every window of ``length`` bytes; gram is a power of two."""
    names = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * _B
    depth, grams = 1, names
    while 2 * depth <= length:
        names = _refine(names, depth)
        depth *= 2
        if depth == gram:
            grams = names
    return grams, _refine(names, length - depth) if length > depth else names


def runs_of(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor name, whole name, first and last window of each run, in order.

    The whole name stands for all bytes that the run's windows cover.
    """
    grams, windows = window_names(text, length, gram)
    order = grams * _A
    order ^= order >> np.uint64(31)
    # The high bits choose the anchor, the low ones the leftmost of equal grams.
    place = np.uint64((1 << 31) - 1)
    order = (order & ~place) | np.arange(order.size, dtype=np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        order = np.minimum(order[:-span], order[span:])
        span *= 2
    if width > span:
        order = np.minimum(order[: span - width], order[width - span :])
    first = np.r_[0, np.flatnonzero(order[1:] != order[:-1]) + 1]
    last = np.r_[first[1:], order.size] - 1
    whole = windows[first] * _A + (last - first).astype(np.uint64)
    whole = (whole ^ (whole >> np.uint64(30))) * _B + windows[last]
    return grams[order[first] & place], whole, first, last


def _joined(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adjacent and overlapping ranges, sorted by their first window, as single ones."""
    reach = np.maximum.accumulate(last)
    start = np.r_[True, first[1:] > reach[:-1] + 1][: first.size]
    return first[start], reach[np.r_[np.flatnonzero(start)[1:] - 1, first.size - 1][: start.sum()]]


_RUN_FIELDS = [("anchor", pa.int64()), ("whole", pa.int64()), ("copies", pa.int32()), ("first", pa.int32()), ("last", pa.int32())]


def _document_runs(text: bytes, length: int, gram: int) -> list[np.ndarray]:
    """The columns of _RUN_FIELDS: each different run once, then ranges that repeat within the text.

    The latter have anchor 0 and no copies.
    """
    anchor, whole, first, last = runs_of(text, length, gram)
    _, index, inverse, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    again = copies[inverse] > 1
    low, high = _joined(first[again], last[again])
    none = np.zeros(low.size, np.int64)
    return [
        np.r_[anchor[index].view(np.int64), none],
        np.r_[whole[index].view(np.int64), none],
        np.r_[copies, none],
        np.r_[first[index], low],
        np.r_[last[index], high],
    ]


def _runs(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            rows, found = [], []
            for i, text in enumerate(batch.column(2)):
                octets = text.as_buffer()
                if octets.size >= length:
                    found.append(_document_runs(octets, length, gram))
                    rows.append(np.full(found[-1][0].size, i))
            if rows:
                owner = pa.array(np.concatenate(rows))
                columns = [pa.array(np.concatenate(c)).cast(t) for c, (_, t) in zip(zip(*found, strict=True), _RUN_FIELDS, strict=True)]
                names = ["doc_id", "digest", *(n for n, _ in _RUN_FIELDS)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), *columns], names=names)

    return run


_CUT = "anchor bigint, crowded boolean, copies bigint, first int, piece binary"


def _pieces(length: int):
    """The bytes that each of a document's listed runs covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            rows, runs, pieces = [], [], []
            for i, (text, listed) in enumerate(zip(batch.column(2), batch.column(3).to_pylist(), strict=True)):
                octets = text.as_buffer()
                for r in listed:
                    rows.append(i)
                    runs.append(r)
                    pieces.append(octets[r["first"] : r["last"] + length].to_pybytes())
            owner = pa.array(rows, pa.int64())
            columns = [pa.array([r[n] for r in runs], t) for n, t in (("anchor", pa.int64()), ("crowded", pa.bool_()), ("copies", pa.int64()), ("first", pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), *columns, pa.array(pieces, pa.binary())],
                names=["doc_id", "digest", "anchor", "crowded", "copies", "first", "piece"],
            )

    return run


def _piece_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all windows inside the pieces, the piece of each, and its offset there."""
    names = window_names(b"".join(pieces), length, 1)[1]
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    piece = np.repeat(np.arange(sizes.size), counts)
    offset = np.arange(piece.size) - np.repeat(np.cumsum(counts) - counts, counts)
    return names[starts[piece] + offset], piece, offset


def _ranges(batch: pa.RecordBatch, piece: np.ndarray, window: np.ndarray) -> pa.RecordBatch:
    """Sorted repeated windows as ranges of each document."""
    start = np.r_[True, (piece[1:] != piece[:-1]) | (window[1:] != window[:-1] + 1)][: piece.size]
    end = np.r_[start[1:], True][: piece.size]
    owner = pa.array(piece[start])
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(owner), batch.column("digest").take(owner), pa.array(window[start], pa.int32()), pa.array(window[end], pa.int32())],
        names=["doc_id", "digest", "first", "last"],
    )


def _compare(length: int):
    """Ranges of windows that occur twice among rows sorted by anchor."""

    def repeated(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        names, piece, offset = _piece_windows(batch.column("piece").to_pylist(), length)
        copies = batch.column("copies").to_numpy()[piece]
        _, inverse = np.unique(names, return_inverse=True)
        # Runs with copies are settled; they are here as partners of the others.
        again = (np.bincount(inverse, copies)[inverse] > 1) & (copies == 1)
        return _ranges(batch, piece[again], (batch.column("first").to_numpy()[piece] + offset)[again])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, 4096):
            anchor = batch.column("anchor").to_numpy()
            if sum(b.column("piece").nbytes for b in held) > TASK_WINDOWS:
                cut = int(np.searchsorted(anchor, anchor[-1]))
                if held[-1].column("anchor")[-1].as_py() != anchor[0]:
                    yield repeated(held)
                    held = []
                elif cut:
                    yield repeated([*held, batch.slice(0, cut)])
                    held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield repeated(held)

    return run


def _named_windows(length: int):
    """The name of every window in the pieces of crowded anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            names, piece, offset = _piece_windows(batch.column("piece").to_pylist(), length)
            owner = pa.array(piece)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(owner) for c in ("doc_id", "digest", "copies")),
                    pa.array(names.view(np.int64)),
                    pa.array(batch.column("first").to_numpy()[piece] + offset, pa.int32()),
                ],
                names=["doc_id", "digest", "copies", "name", "window"],
            )

    return run


def repeated_windows(texts: DataFrame, length: int, gram: int, anchor_runs: int = ANCHOR_RUNS) -> DataFrame:
    """Ranges ``first`` to ``last`` of window starts whose bytes start anywhere else too.

    ``texts`` has ``doc_id``, ``digest`` (a hash of the text) and ``text`` (binary).
    """
    owner = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, digest bigint"
    span = ["doc_id", "digest", "first", "last"]
    runs = stage(texts.mapInArrow(_runs(length, gram), f"{owner}, anchor bigint, whole bigint, copies int, first int, last int"), "runs")
    anchored = runs.where("copies > 0")
    anchors = anchored.groupBy("anchor").agg(F.sum("copies").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    shared = stage(anchored.join(stage(anchors.where("n > 1"), "anchors"), "anchor").drop("n"), "shared")
    mixed = shared.where("low <> high")
    wholes = stage(
        mixed.groupBy("anchor", "whole").agg(F.sum("copies").alias("copies"), F.min(F.struct(*span)).alias("one")), "wholes"
    )
    copied = wholes.where("copies > 1").select("anchor", "whole")
    crowded = stage(wholes.groupBy("anchor").count().where(F.col("count") > anchor_runs).select("anchor", F.lit(True).alias("crowded")), "crowded")
    listed = (
        wholes.join(crowded, "anchor", "left")
        .select("one.*", "anchor", "copies", F.coalesce("crowded", F.lit(False)).alias("crowded"))
        .groupBy("doc_id", "digest")
        .agg(F.collect_list(F.struct("anchor", "crowded", "copies", "first", "last")).alias("listed"))
    )
    pieces = stage(with_text(texts, listed, "inner").select("doc_id", "digest", "text", "listed").mapInArrow(_pieces(length), f"{owner}, {_CUT}"), "pieces")
    compared = (
        pieces.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), f"{owner}, first int, last int")
    )
    names = pieces.where("crowded").mapInArrow(_named_windows(length), f"{owner}, copies bigint, name bigint, window int")
    again = stage(names.groupBy("name").agg(F.sum("copies").alias("n")).where("n > 1").select("name"), "names")
    spread = names.where("copies = 1").join(again, "name", "left_semi").select("doc_id", "digest", F.col("window").alias("first"), F.col("window").alias("last"))
    return (
        runs.where("copies = 0 or copies > 1").select(span)
        .unionByName(shared.where("low = high").select(span))
        .unionByName(mixed.join(copied, ["anchor", "whole"], "left_semi").select(span))
        .unionByName(compared)
        .unionByName(spread)
    )


def _cut(length: int):
    """Each text without the bytes that its repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            kept, removed = [], []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                spans: list[list[int]] = []
                for r in sorted(ranges or (), key=lambda r: r["first"]):
                    if spans and r["first"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], r["last"] + length)
                    else:
                        spans.append([r["first"], r["last"] + length])
                edges = [0, *(e for s in spans for e in s), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in spans])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, kind), pa.array(kept, pa.binary())], names=["doc_id", "removed", "kept"])

    return run


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, anchor_runs: int = ANCHOR_RUNS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``doc_id``, ``removed`` (array of start and end, in bytes of the UTF-8 text) and
    ``kept`` (the other bytes, joined) for every row of ``docs``. All copies go, the first one
    too. A null text counts as empty; texts shorter than ``length`` stay whole. Rows that
    repeat an id and a text are copies of each other. ``gram`` is a power of two up to
    ``length``.
    """
    texts = id_and_text(docs, id_col, text_col).select("doc_id", F.xxhash64("text").alias("digest"), utf8(F.col("text")).alias("text"))
    spans = repeated_windows(texts, length, gram, anchor_runs)
    by_text = spans.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return (
        with_text(texts, by_text, "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(_cut(length), f"doc_id {kind}, removed array<struct<start:int,end:int>>, kept binary")
    )
