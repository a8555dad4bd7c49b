"""Document quality from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random index vector. A token's word vector is the sum of the index
vectors around all its occurrences in the corpus, so tokens used alike get like vectors. Documents
pool the vectors of their tokens; a two-layer network learns the label from them, and a temperature
fitted on rows that the network has not seen makes its probabilities honest.

Every distinct token has a vector of its own, however many there are. The vectors of ``HEAD_WORDS``
frequent tokens, most of any text, are sent to all tasks. Occurrences of the others are shuffled to
their word, where its vector is summed up, and that sum is shuffled back to the document. Both ways
a task packs what it has for another one into compressed columns, so that shuffles stay smaller than
the texts. Which tokens are sent to all only decides who does the work, not the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.shingles import mix, text_buffer, word_hashes
from keelson.session import reliable_checkpoint

HEAD_WORDS = 1 << 18
HEAD_SAMPLE_ROWS = 20_000
DIMENSIONS = 32
INDEX_ENTRIES = 2
WINDOW = 2
FEATURES = DIMENSIONS + 3
TRAINING_ROWS = 40_000
HIDDEN_UNITS = 32
PARTIAL_SUMS_A_TASK = 32
LEAST_WORD_GROUPS = 256
TEXTS_A_WORD_GROUP = 4000

_ROWS_AT_ONCE = 256
_TOKENS_AT_ONCE = 1 << 17
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER, np.uint8)
    classes[[0x20, *range(0x09, 0x0E)]] = _SPACE
    classes[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = _LETTER
    classes[ord("0"):ord("9") + 1] = _DIGIT
    return classes


_CLASSES = _byte_classes()
_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _class_spans(block: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters, of digits and of other signs."""
    classes = _CLASSES[block]
    change = np.ones(len(block) + 1, bool)
    change[1:-1] = classes[1:] != classes[:-1]
    change[cuts] = True
    edges = np.flatnonzero(change)
    starts = edges[:-1]
    kept = classes[starts] != _SPACE
    return starts[kept], edges[1:][kept]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every token in order, row bounds); case counts."""
    return word_hashes(*text_buffer(texts), spans=_class_spans, values=_VALUES)


# An entry of an index vector is a code: its dimension, plus DIMENSIONS if it is negative.
_NO_ENTRY = 2 * DIMENSIONS
_ENTRY_VECTORS = np.concatenate([np.eye(DIMENSIONS), -np.eye(DIMENSIONS), np.zeros((1, DIMENSIONS))]).astype(np.int8)


def _contexts(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Codes of all index entries around every token, eight bytes each."""
    own = np.stack([(words >> np.uint64(8 * i)) % np.uint64(_NO_ENTRY) for i in range(INDEX_ENTRIES)], axis=1).astype(np.uint8)
    codes = np.full((len(words), 2 * WINDOW, INDEX_ENTRIES), _NO_ENTRY, np.uint8)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for step in range(1, WINDOW + 1):
        left = np.flatnonzero(rows[step:] == rows[:-step])
        codes[left, 2 * step - 2] = own[left + step]
        codes[left + step, 2 * step - 1] = own[left]
    return codes.reshape(len(words), 2 * WINDOW * INDEX_ENTRIES)


def _unit(sums: np.ndarray) -> np.ndarray:
    """Vectors of length 127, rounded to bytes."""
    return np.rint(sums * (127 / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9))).astype(np.int8)


def _places(head: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in the sorted ``head``, and whether it is there."""
    if not len(head):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(head, words), len(head) - 1)
    return at, head[at] == words


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(start, _ROWS_AT_ONCE)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        words, counts = np.unique(_tokens(part.column("body"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the ``HEAD_WORDS`` most frequent tokens in about ``HEAD_SAMPLE_ROWS`` texts."""
    share = min(1.0, HEAD_SAMPLE_ROWS / max(texts.count(), 1))
    sample = texts.where(F.col("k") <= F.lit(int((share - 0.5) * 2 ** 64))) if share < 1 else texts
    counts = sample.select("body").mapInArrow(_counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).select("word").toPandas()
    return np.sort(top["word"].to_numpy(np.int64).view(np.uint64))


def _packed(numbers: np.ndarray) -> bytes:
    """Signed integers, compressed: the lowest bytes of all, then the next ones, which are mostly zero."""
    folded = (numbers << 1) ^ (numbers >> (8 * numbers.itemsize - 1))
    data = np.ascontiguousarray(folded).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    squeeze = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS, 9, zlib.Z_RLE)
    return squeeze.compress(data) + squeeze.flush()


def _unpacked(data: bytes, kind) -> np.ndarray:
    """The inverse of ``_packed`` for numbers of the type ``kind``, in one dimension."""
    size = np.dtype(kind).itemsize
    columns = np.frombuffer(zlib.decompress(data, -zlib.MAX_WBITS), np.uint8).reshape(size, -1)
    folded = np.ascontiguousarray(columns.T).view(f"u{size}").ravel()
    return ((folded >> 1) ^ (0 - (folded & 1))).view(kind)


def _one_binary(data: bytes, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], [name])


def _head_sums(shared):
    """One table of summed index vectors of the frequent words for all texts of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, width = shared.value, _NO_ENTRY + 1
        counts = np.zeros(len(head) * width, np.int32)
        for part in _parts(batches):
            words, first = _tokens(part.column("body"))
            codes = _contexts(words, first)
            for start in range(0, len(words), _TOKENS_AT_ONCE):
                at, known = _places(head, words[start:start + _TOKENS_AT_ONCE])
                np.add.at(counts, (at[known, None] * width + codes[start:start + _TOKENS_AT_ONCE][known]).ravel(), np.int32(1))
        counts = counts.reshape(len(head), width)
        yield _one_binary(_packed((counts[:, :DIMENSIONS] - counts[:, DIMENSIONS:_NO_ENTRY]).astype(np.int64)), "sums")
    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for packed in batch.column("sums"):
            sums = _unpacked(packed.as_py(), np.int64)
            total = sums if total is None else total + sums
    if total is not None:
        yield _one_binary(_packed(total), "sums")


def _to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column("sums"):
            yield _one_binary(_unit(_unpacked(packed.as_py(), np.int64).reshape(-1, DIMENSIONS)).tobytes(), "vectors")


def head_vectors(texts: DataFrame, head) -> np.ndarray:
    """Word vectors of the broadcast ``head`` from all texts; tables are added up in steps, a few in each task."""
    sums = texts.select("body").mapInArrow(_head_sums(head), "sums binary")
    left = sums.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // PARTIAL_SUMS_A_TASK)
        sums = sums.repartition(left).mapInArrow(_added, "sums binary")
    found = sums.mapInArrow(_to_vectors, "vectors binary").first()
    table = np.frombuffer(found[0], np.int8) if found else np.zeros(len(head.value) * DIMENSIONS, np.int8)
    return table.reshape(-1, DIMENSIONS)


# Rows on their way to a group of words (``place``) and back to the task that has read the texts
# (``home``). Those of a text (with k) carry its sums as 32-bit floats: the vectors of its frequent
# words, how well these fit their surroundings, and its length. The others carry packed columns with
# an entry for each occurrence of another word: its text's place among those of the task, then on the
# way out the word and its context, on the way back the word's summed contexts and the fit.
_TO_WORDS = "place int, home int, doc_id bigint, k bigint, sums binary, owners binary, words binary, around binary"
_TO_TEXTS = "home int, doc_id bigint, k bigint, sums binary, owners binary, fits binary"
_FIT = DIMENSIONS
_LENGTH = DIMENSIONS + 1


def _batch(schema: str, size: int, **columns) -> pa.RecordBatch:
    """Rows of a schema of integers and binaries; columns that are not given are null."""
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = {name: kinds[kind] for name, kind in (field.split() for field in schema.split(", "))}
    made = [pa.array(columns[name], kind) if name in columns else pa.nulls(size, kind) for name, kind in fields.items()]
    return pa.RecordBatch.from_arrays(made, list(fields))


def _binaries(rows: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as one binary value."""
    data = np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1)
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(data.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(data.tobytes())])


def _in_order(texts: pa.Table) -> np.ndarray:
    """Row numbers by id and text, so that a text's place doesn't depend on the order of arrival."""
    return pa.compute.sort_indices(texts, sort_keys=[("doc_id", "ascending"), ("k", "ascending")]).to_numpy()


def _split_texts(shared, groups: int):
    """One row for every text with the sums of its frequent words, and one for each group of other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, vectors = shared.value
        signed = np.concatenate([vectors, -vectors, np.zeros((len(vectors), 1), np.int8)], axis=1)
        texts, pooled_sums, others, home, before = [], [], [], 0, 0
        for part in _parts(batches):
            words, first = _tokens(part.column("body"))
            codes, home = _contexts(words, first), part.column("home")[0].as_py()
            rows = np.repeat(np.arange(part.num_rows), np.diff(first))
            sums = np.zeros((part.num_rows, _LENGTH + 1), np.float32)
            sums[:, _LENGTH] = np.diff(first)
            for start in range(0, len(words), _TOKENS_AT_ONCE):
                span = slice(start, start + _TOKENS_AT_ONCE)
                at, known = _places(head, words[span])
                owner, around = rows[span], codes[span]
                if known.any():
                    found, owners = at[known], owner[known]
                    starts = np.flatnonzero(np.diff(owners, prepend=-1))
                    sums[owners[starts], :DIMENSIONS] += np.add.reduceat(vectors[found], starts, axis=0, dtype=np.int64)
                    fits = signed[found[:, None], around[known]].sum(axis=1, dtype=np.int64)
                    sums[owners[starts], _FIT] += np.add.reduceat(fits, starts)
                others.append((words[span][~known], (before + owner[~known]).astype(np.int32), around[~known]))
            texts.append(part.select(["doc_id", "k"]))
            pooled_sums.append(sums)
            before += part.num_rows
        if not texts:
            return
        texts, sums = pa.Table.from_batches(texts).combine_chunks(), np.concatenate(pooled_sums)
        order = _in_order(texts)
        for start in range(0, before, _ROWS_AT_ONCE):
            some = order[start:start + _ROWS_AT_ONCE]
            ids = texts.take(some).combine_chunks()
            yield _batch(_TO_WORDS, len(some), place=some.astype(np.int64) % groups, home=np.full(len(some), home),
                         doc_id=ids["doc_id"].to_pylist(), k=ids["k"].to_pylist(), sums=_binaries(sums[some]))
        if not others:
            return
        places = np.empty(before, np.int32)
        places[order] = np.arange(before, dtype=np.int32)
        words, owners, around = (np.concatenate(column) for column in zip(*others))
        del others
        group, within = (words % np.uint64(groups)).astype(np.int32), (words // np.uint64(groups)).view(np.int64)
        order = np.lexsort((within, group))
        bounds = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
        for start, end in zip(bounds[:-1], bounds[1:]):
            some = order[start:end]
            yield _batch(_TO_WORDS, 1, place=[group[some[0]]], home=[home], owners=[_packed(places[owners[some]])],
                         words=[_packed(np.diff(within[some], prepend=0))], around=[_packed(around[some].view(np.int8).ravel())])
    return run


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """One table with all rows of each value of the sorted ``column``."""
    held, last = [], None
    for batch in batches:
        values = batch.column(column).to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else []
        for start, end in zip(bounds[:-1], bounds[1:]):
            if held and values[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = values[start]
    if held:
        yield pa.Table.from_batches(held)


def _texts_and_others(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    of_text = table.column("k").is_valid()
    return table.filter(of_text), table.filter(pa.compute.invert(of_text))


def _words_to_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the contexts of each word and give them to all its occurrences; rows of texts pass."""
    for table in _whole_groups(batches, "place"):
        texts, packs = _texts_and_others(table)
        yield from texts.select(["home", "doc_id", "k", "sums", "owners"]).append_column("fits", pa.nulls(len(texts), pa.binary())).to_batches()
        if not len(packs):
            continue
        columns = {name: packs[name].to_pylist() for name in ("home", "owners", "words", "around")}
        owners = [_unpacked(data, np.int32) for data in columns["owners"]]
        words = np.concatenate([np.cumsum(_unpacked(data, np.int64)) for data in columns["words"]])
        codes = np.concatenate([_unpacked(data, np.int8) for data in columns["around"]]).reshape(len(words), -1)
        around = np.zeros((len(words), DIMENSIONS), np.int16)
        for entry in codes.T:
            around += _ENTRY_VECTORS[entry]
        order = np.argsort(words, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(words[order]) != 0]))
        sums = np.add.reduceat(around[order], starts, axis=0, dtype=np.int32)
        word = np.empty(len(words), np.int64)
        word[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words)))
        vectors, start = _unit(sums), 0
        for home, places in zip(columns["home"], owners):
            by_text = np.argsort(places, kind="stable")
            some = start + by_text
            fits = np.einsum("ij,ij->i", vectors[word[some]], around[some], dtype=np.int32, casting="unsafe")
            yield _batch(_TO_TEXTS, 1, home=[home], owners=[_packed(np.diff(places[by_text], prepend=np.int32(0)))],
                         sums=[_packed(sums[word[some]].ravel())], fits=[_packed(fits)])
            start += len(places)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of every text: its mean word vector, that vector's length, how well its words fit
    their surroundings on average, and the logarithm of the number of tokens."""
    for table in _whole_groups(batches, "home"):
        texts, packs = _texts_and_others(table)
        texts = texts.take(_in_order(texts)).combine_chunks()
        sums = np.frombuffer(b"".join(texts["sums"].to_pylist()), np.float32).reshape(-1, _LENGTH + 1).astype(np.float64)
        for owners, of_words, fits in zip(*(packs[name] for name in ("owners", "sums", "fits"))):
            places = np.cumsum(_unpacked(owners.as_py(), np.int32))
            vectors = _unit(_unpacked(of_words.as_py(), np.int32).reshape(-1, DIMENSIONS))
            starts = np.flatnonzero(np.diff(places, prepend=-1))
            sums[places[starts], :DIMENSIONS] += np.add.reduceat(vectors, starts, axis=0, dtype=np.int64)
            sums[places[starts], _FIT] += np.add.reduceat(_unpacked(fits.as_py(), np.int32), starts, dtype=np.int64)
        length = np.maximum(sums[:, _LENGTH:], 1)
        mean = sums[:, :DIMENSIONS] / length / 127
        out = np.concatenate([mean, np.linalg.norm(mean, axis=1, keepdims=True), sums[:, _FIT:_LENGTH] / length / 127,
                              np.log(length)], axis=1).astype(np.float32)
        features = pa.array(list(out), pa.list_(pa.float32()))
        yield from texts.select(["doc_id", "k"]).append_column("features", features).to_batches()


def pooled(texts: DataFrame) -> DataFrame:
    """``doc_id, k, features`` of every row of ``texts``, which holds ``doc_id, k, body``.

    Tokens outside the frequent ones are rare, so one task can hold all occurrences of such a word,
    and a task that reads texts can hold all such tokens in them, 20 bytes each.
    """
    context = texts.sparkSession.sparkContext
    head = frequent_words(texts)
    vectors = head_vectors(texts, context.broadcast(head))
    groups = max(LEAST_WORD_GROUPS, texts.count() // TEXTS_A_WORD_GROUP)
    split = texts.withColumn("home", F.spark_partition_id()).mapInArrow(
        _split_texts(context.broadcast((head, vectors)), groups), _TO_WORDS)
    by_word = split.repartition("place").sortWithinPartitions("place")
    by_text = by_word.mapInArrow(_words_to_texts, _TO_TEXTS).repartition("home").sortWithinPartitions("home")
    return by_text.mapInArrow(_features, "doc_id bigint, k bigint, features array<float>")


# ---------------------------------------------------------------------------


class Network:
    """Two layers in numpy: tanh units, then a logistic output at a fitted temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, steps: int = 3000, batch: int = 512, seed: int = 1):
        random = np.random.default_rng(seed)
        self.mean, self.spread, self.temperature = features.mean(axis=0), features.std(axis=0) + 1e-6, 1.0
        share = (labels.sum() + 1) / (len(labels) + 2)
        width = features.shape[1]
        self.weights = [random.normal(0, width ** -0.5, (width, HIDDEN_UNITS)), np.zeros(HIDDEN_UNITS),
                        np.zeros(HIDDEN_UNITS), np.array(np.log(share / (1 - share)))]
        if labels.min() == labels.max():
            return
        order = random.permutation(len(labels))
        held, seen = order[:len(order) // 5], order[len(order) // 5:]
        self._fit((features - self.mean) / self.spread, labels, seen, steps, batch, random)
        self._calibrate(features[held], labels[held])

    def _fit(self, inputs, labels, seen, steps, batch, random) -> None:
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            rows = seen[random.integers(len(seen), size=batch)]
            a, b, c, d = self.weights
            hidden = np.tanh(inputs[rows] @ a + b)
            error = (1 / (1 + np.exp(-(hidden @ c + d))) - labels[rows]) / batch
            back = np.outer(error, c) * (1 - hidden ** 2)
            slopes = [inputs[rows].T @ back + 1e-5 * a, back.sum(axis=0), hidden.T @ error + 1e-5 * c, error.sum()]
            rate = 0.01 * (1 - step / (steps + 1))
            for i, slope in enumerate(slopes):
                m, v = moments[i]
                m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
                moments[i] = m, v
                self.weights[i] = self.weights[i] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def _calibrate(self, features, labels) -> None:
        """The temperature with the least log loss on rows that the fit left out."""
        raw = self._raw(features)
        losses = {t: np.logaddexp(0, np.where(labels == 1, -raw, raw) / t).mean() for t in np.geomspace(0.25, 8, 61)}
        self.temperature = min(losses, key=losses.get) if len(labels) else 1.0

    def _raw(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(((features - self.mean) / self.spread) @ a + b) @ c + d

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(features) / self.temperature, -30, 30)))


def _scored(network: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, FEATURES)
            scores = network.scores(features) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("k"), pa.array(scores, pa.float64())],
                                             ["doc_id", "k", "score"])
    return run


def is_held_out(doc_id):
    """Whether labels of this id are kept for testing: one id in three by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _training_sample(labelled: DataFrame) -> DataFrame:
    """The ``TRAINING_ROWS`` rows with the lowest hashes, or all if there are fewer.

    Hashes spread evenly, so a bound that twice as many rows should pass goes first; without it
    every partition would send that many rows of its own to the task that picks the lowest.
    """
    order = F.xxhash64("doc_id", "k")
    share = min(1.0, 2 * TRAINING_ROWS / max(labelled.count(), 1))
    low = labelled.where(order <= F.lit(int((share - 0.5) * 2 ** 64))) if share < 1 else labelled
    return low.orderBy(order).limit(TRAINING_ROWS)


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, k, score`` of every document: the probability that its label is 1.

    ``labels`` holds ``doc_id`` and ``label``; only 0 and 1 count, of repeated ids their mean. The
    network learns from up to ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id,
    and never from ids that ``is_held_out``. Word vectors come from all texts. Null and empty texts
    have a score like any other. ``k`` is a hash of the text that tells rows of one id apart.
    Without labels every score is 0.5.
    """
    texts = docs.select("doc_id", F.xxhash64(text).alias("k"), F.col(text).alias("body"))
    features = reliable_checkpoint(pooled(texts))
    known = labels.where(F.col("label").isin(0, 1) & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.round(F.avg("label")).alias("label"))
    rows = _training_sample(features.join(known, "doc_id")).select("features", "label").toPandas()
    if len(rows):
        network = Network(np.stack(rows["features"]).astype(np.float64), rows["label"].to_numpy(np.float64))
    else:
        network = Network(np.zeros((2, FEATURES)), np.array([0.0, 1.0]), steps=0)
    return features.mapInArrow(_scored(network), "doc_id bigint, k bigint, score double")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; predicted is 1 from a score of 0.5."""
    return score_quality(docs, labels).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score of at least 0.5, all columns unchanged."""
    good = score_quality(docs, labels).where("score >= 0.5").select(F.col("doc_id").alias("good_id"), F.col("k").alias("good_k")).distinct()
    return docs.join(good, docs["doc_id"].eqNullSafe(good["good_id"]) & (F.xxhash64(docs["text"]) == good["good_k"]), "left_semi")
