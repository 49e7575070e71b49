"""Pack tokenised documents into windows of one length by multiway differencing.

Documents longer than a window are cut; whole windows go out as they are. The other pieces
are gathered to batches worth some hundred windows and dealt out by the differencing method
of Karmarkar and Karp: every piece starts as a partition of its own with one filled window,
and the two partitions with the largest imbalance are merged, fullest windows onto emptiest,
until one is left. If its fullest window is over capacity, the method runs again with one
window more.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.bpe import PairEncoder, text_groups
from wreckon.llm.store import keep_batches_small, read_table, tidy

WINDOW = 4096
END_ID = 2
# Windows packed at once: more waste less padding, at more memory and time per task.
WINDOWS_AT_ONCE = 128


def differencing(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Window number per length, by Karmarkar-Karp differencing into ``windows`` windows."""
    n = len(lengths)
    if n == 0:
        return np.zeros(0, np.int64)
    sums: dict[int, np.ndarray] = {}
    heap = [(-int(length), i) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    merged: list[tuple[int, int, np.ndarray]] = []
    empty = np.zeros(windows, np.int64)

    def levels(node: int) -> np.ndarray:
        if node >= n:
            return sums.pop(node)
        out = empty.copy()
        out[-1] = lengths[node]
        return out

    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = levels(a) + levels(b)[::-1]  # each is sorted: emptiest onto fullest
        order = np.argsort(total, kind="stable")
        node = n + len(merged)
        merged.append((a, b, order))
        sums[node] = total[order] - total[order[0]]
        heapq.heappush(heap, (-int(sums[node][-1]), node))
    # Walk back: where[k] is the final window of a partition's k-th window.
    where = {heap[0][1]: np.arange(windows)}
    for node in range(n + len(merged) - 1, n - 1, -1):
        a, b, order = merged[node - n]
        final = np.empty(windows, np.int64)
        final[order] = where.pop(node)
        where[a], where[b] = final, final[::-1]
    return np.array([where[i][-1] for i in range(n)], np.int64)


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Window number per length, so that no window exceeds ``capacity``. No length may."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        found = differencing(lengths, windows)
        if np.bincount(found, lengths, windows).max(initial=0) <= capacity:
            return found
        windows += 1


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut and pack all documents; one row per piece.

    ``ids`` holds the piece's token ids (little-endian unsigned 32-bit), ``start`` its place
    in the document, ``sequence_id`` and ``offset`` its place in the packed windows. Every
    document ends with ``end_id``; a null or empty text is that id alone. Repeated rows are
    packed as often as they occur, null ids are carried along, and other columns are ignored.

    Batches are packed where the documents are read, so nothing is shuffled. Sequence ids
    are made of the partition's number, so ``docs`` should come from a stored table.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, end = PairEncoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        pieces, waiting = [], 0

        def packed() -> pd.DataFrame:
            nonlocal sequence, pieces, waiting
            windows = pack(np.array([p[2] for p in pieces], np.int64), window)
            filled: dict[int, int] = {}
            rows = []
            for piece, k in zip(pieces, windows.tolist()):
                rows.append((*piece, sequence + k, filled.get(k, 0)))
                filled[k] = filled.get(k, 0) + piece[2]
            sequence += int(windows.max(initial=-1)) + 1
            pieces, waiting = [], 0
            return frame(rows)

        def encoded(docs_read: pd.DataFrame) -> Iterator[tuple]:
            texts = docs_read["text"].tolist()
            for part in text_groups(texts):
                yield from zip(docs_read["doc_id"].iloc[part], codec.encode(texts[part]))

        for docs_read in frames:
            whole = []
            for doc_id, ids in encoded(docs_read):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    part = ids[4 * start : 4 * (start + window)]
                    piece = (doc_id, start, len(part) // 4, part, total)
                    if piece[2] == window:
                        whole.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        pieces.append(piece)
                        waiting += piece[2]
                if waiting >= (WINDOWS_AT_ONCE - 0.1) * window:
                    yield packed()
                if len(whole) >= WINDOWS_AT_ONCE:
                    yield frame(whole)
                    whole = []
            yield frame(whole)
        yield packed()

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[part.split()[0] for part in PIECES.split(", ")])
        return out.astype({"doc_id": "Int64"})

    keep_batches_small(docs.sparkSession)
    text = F.col("text").cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInPandas(tidy(batches), PIECES)


def packing_report(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed windows, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
