"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The vectors are cut into halves, and each half is coded by its nearest centre, so that two small
codebooks form a fine grid of cells (an inverted multi-index). A cell's score with an anchor is at most
the sum of two half scores: the anchor's product with the half's centre, plus the anchor's length times
the radius of the rows around that centre. A heap visits the cells in the order of these sums, and a
search ends once no cell left can change its answer. Results are therefore exact; the codebooks,
fitted on a sample, only decide how early it ends.

The rows are dealt to blocks of bounded size by their id. Every anchor passes every block, as one row of
a stream; what the blocks return is a few rows for each anchor.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import stored_table

# Rows on which the codebooks are fitted, and centres for each half.
SAMPLE_ROWS = 20_000
CENTRES = 16
FIT_ROUNDS = 10
# Rows of a block, which one task holds in memory.
BLOCK_ROWS = 65_536
# Rows that are scored at once while cells are visited.
STEP_ROWS = 2048


def fit_codebook(half: np.ndarray, centres: int = CENTRES) -> np.ndarray:
    """Centres of ``half`` by k-means from evenly spaced rows."""
    start = np.unique(half, axis=0)
    book = start[np.linspace(0, len(start) - 1, min(centres, len(start))).astype(int)]
    for _ in range(FIT_ROUNDS):
        codes = nearest(half, book)
        sums = np.zeros_like(book)
        np.add.at(sums, codes, half)
        counts = np.bincount(codes, minlength=len(book))[:, None]
        book = np.where(counts > 0, sums / np.maximum(counts, 1), book)
    return book


def nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book**2).sum(axis=1) - 2 * half @ book.T, axis=1)


class MultiIndex:
    """The rows of a block by cell, each cell being a pair of half codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        cut = books[0].shape[1]
        halves = (vectors[:, :cut], vectors[:, cut:])
        codes = [nearest(half, book) for half, book in zip(halves, books)]
        order = np.lexsort((codes[1], codes[0]))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        cells = codes[0][order] * len(books[1]) + codes[1][order]
        self.starts = np.searchsorted(cells, np.arange(len(books[0]) * len(books[1]) + 1)).tolist()
        self.books, self.cut, self.radii = books, cut, []
        for half, code, book in zip(halves, codes, books):
            radii = np.full(len(book), -np.inf)  # a centre without rows bounds nothing
            np.maximum.at(radii, code, np.sqrt(((half - book[code])**2).sum(axis=1)))
            self.radii.append(radii)

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
        """(ids, labels, scores) of more and more rows, with a bound on the scores of all rows to come."""
        bounds = []
        for part, book, radii in zip((anchor[:self.cut], anchor[self.cut:]), self.books, self.radii):
            bounds.append(book @ part + math.sqrt(part @ part) * radii if part.any() else np.where(radii >= 0, 0.0, -np.inf))
        first, second = (np.argsort(-b) for b in bounds)
        highs, lows = bounds[0][first].tolist(), bounds[1][second].tolist()
        slack = 1e-9 * (1 + abs(highs[0]) + abs(lows[0]))
        heap, waiting, n_waiting, width = [(-highs[0] - lows[0], 0, 0)], [], 0, len(lows)
        while heap:
            _, i, j = heapq.heappop(heap)
            # Each pair enters the heap once: from its left neighbour, or from above in the first column.
            if j + 1 < width and lows[j + 1] > -math.inf:
                heapq.heappush(heap, (-highs[i] - lows[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(highs) and highs[i + 1] > -math.inf:
                heapq.heappush(heap, (-highs[i + 1] - lows[0], i + 1, 0))
            cell = int(first[i]) * width + int(second[j])
            start, stop = self.starts[cell], self.starts[cell + 1]
            if stop > start:
                waiting.append(np.arange(start, stop))
                n_waiting += stop - start
            if waiting and (n_waiting >= STEP_ROWS or not heap):
                rows = np.concatenate(waiting)
                left = -heap[0][0] + slack if heap else -math.inf
                yield self.ids[rows], self.labels[rows], self.vectors[rows] @ anchor, left
                waiting, n_waiting = [], 0

    def positives(self, anchor_id: int, label: int, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best other rows of the anchor's label."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for new_ids, labels, new_scores, left in self.visit(anchor):
            fits = (labels == label) & (new_ids != anchor_id)
            ids, scores = _best(np.concatenate([ids, new_ids[fits]]), np.concatenate([scores, new_scores[fits]]), k)
            if len(ids) == k and scores[-1] > left:
                break
        return ids, scores

    def negatives(self, label: int, anchor: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple]:
        """(ids, scores) of the ``k`` best rows of other labels within each window of scores."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        lowest, highest = min(low for low, _ in windows), max(high for _, high in windows)
        for new_ids, labels, new_scores, left in self.visit(anchor):
            fits = (labels != label) & (new_scores >= lowest) & (new_scores <= highest)
            ids, scores = np.concatenate([ids, new_ids[fits]]), np.concatenate([scores, new_scores[fits]])
            # A window is certain once it has k rows above all that is left, or nothing left can reach it.
            if all(left < low or np.count_nonzero((scores > left) & (scores <= high) & (scores >= low)) >= k
                   for low, high in windows):
                break
        return [_best(ids[inside], scores[inside], k)
                for inside in ((scores >= low) & (scores <= high) for low, high in windows)]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > 4 * k:  # only rows that score at least as high as the k-th are worth sorting
        high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[high], scores[high]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


# ---------------------------------------------------------------------------


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; short ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


Search = Callable[[MultiIndex, dict, np.ndarray], Iterator[tuple]]


def _searcher(books: list[np.ndarray], width: int, search: Search, names: list[str]):
    """Build the index of each block from the rows that come first, then pass its anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, index = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "is_anchor")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if keys[0, start] != block:
                    block, parts, index = keys[0, start], [], None
                vectors = _matrix(part.column("vector"), width)
                if not keys[1, start]:
                    parts.append((part.column("id").to_numpy(), part.column("label").to_numpy(), vectors))
                    continue
                if index is None and parts:
                    index, parts = MultiIndex(*(np.concatenate(c) for c in zip(*parts)), books), []
                if index is not None:
                    found = [row for anchor, vector in zip(part.select(["id", "label", "positives"]).to_pylist(), vectors)
                             for row in search(index, anchor, vector)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or
                                                     [pa.array([], pa.int64()) for _ in names], names)
    return run


def _positives_search(k: int) -> Search:
    def search(index: MultiIndex, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
        for other, score in zip(*index.positives(anchor["id"], anchor["label"], vector, k)):
            yield anchor["id"], int(other), int(score)
    return search


def _negatives_search(k: int, low: int, high: int) -> Search:
    def search(index: MultiIndex, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
        positives = [p for p in anchor["positives"] if p["score"] >= 0]  # below 0 the window is empty
        if not positives:
            return
        windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
        for positive, (ids, scores) in zip(positives, index.negatives(anchor["label"], vector, windows, k)):
            for other, score in zip(ids, scores):
                yield anchor["id"], positive["id"], positive["score"], int(other), int(score)
    return search


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for rows ``id, label, vector``.

    The score of two rows is their inner product. An anchor's positives are its ``n_positives`` best rows
    of the same label; for each of them, the ``n_negatives`` best rows of other labels are returned whose
    score is between ``window`` percent of the positive's. Ties go to the smaller id. Every row is searched.

    Vectors hold whole numbers; scores are exact below 2^53. Rows with a null id, label, vector or component take
    no part. Short vectors count as filled up with zeros. Of rows with one id the least label and vector count. Other columns
    are ignored, so any may be there.
    """
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                           & ~F.exists("vector", F.isnull))
    typed = usable.select(F.col("id").cast("bigint").alias("id"), is_anchor.alias("is_anchor"),
                          F.struct(F.col("label").cast("bigint").alias("label"), "vector").alias("row"))
    rows = stored_table(typed.groupBy("id").agg(F.max("is_anchor").alias("is_anchor"), F.min("row").alias("row"))
                        .select("id", "is_anchor", "row.*"), "vectors")
    total = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(total.width or 0, 2)
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow().column("vector")
    drawn = _matrix(sample.combine_chunks(), width) if total.n else np.zeros((1, width))
    books = [fit_codebook(half) for half in (drawn[:, :width // 2], drawn[:, width // 2:])]

    # As many blocks as tasks can run at once, and more only where a block would grow too large.
    n_blocks = max(rows.sparkSession.sparkContext.defaultParallelism, total.n // BLOCK_ROWS + 1)
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    stored = rows.select(block.alias("block"), F.lit(False).alias("is_anchor"), "id", "label", "vector")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def searched(anchors: DataFrame, search: Search, names: list[str]) -> DataFrame:
        dealt = stored.unionByName(anchors.select(everywhere.alias("block"), F.lit(True).alias("is_anchor"), "*"),
                                   allowMissingColumns=True)
        return (dealt.repartitionById(n_blocks, "block").sortWithinPartitions("block", "is_anchor")
                .mapInArrow(_searcher(books, width, search, names), ", ".join(f"{n} bigint" for n in names)))

    def ranked(found: DataFrame, keys: list[str], score: str, other: str) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other)))

    kinds = "array<struct<score:bigint,id:bigint>>"
    anchors = rows.where("is_anchor").select("id", "label", "vector")
    near = searched(anchors.withColumn("positives", F.lit(None).cast(kinds)), _positives_search(n_positives), ["anchor", "id", "score"])
    positives = (ranked(near, ["anchor"], "score", "id").where(F.col("rank") <= n_positives)
                 .groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("score", "id")).alias("positives")))
    pairs = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    mined = searched(anchors.join(positives, "id"), _negatives_search(n_negatives, *window), pairs)
    return (ranked(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id").where(F.col("rank") <= n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
