"""Byte-pair encoding and decoding through a deterministic automaton of merge gadgets.

The automaton reads tokens. At first one state has an arc for every base symbol. Each merge
``left + right -> token`` then adds a gadget, in order of priority: the new token's arcs lead where
those of ``right`` lead and open wherever those of ``left`` are open, and after ``left`` the arc for
``right`` closes. So a sequence of tokens is a path exactly when it is the encoding that the merges
produce, and each word has one path.

States that no gadget told apart yet are shared, and so are tokens whose arcs are open in the same
states. That keeps the table small enough to send to every task: 20 megabytes for 49,000 merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import packed_row, schema_beside_row

WORD_END = "</w>"
MAX_CACHED_WORDS = 400_000
NO_TOKEN = -1  # marks a beginning of longer labels that is no label itself

# Unicode white space, as the tokenizer file's patterns mean it by \s.
_SPACE = r"\t-\r\x20\x85\xA0  -     　"
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeAutomaton:
    """The compiled merges; ``path`` returns the token ids of one word given as bytes.

    Row ``state[token]`` of the table is the state after a token, and column ``column[token]`` says
    in which states the token has an arc.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values()) + 1
        self.state, self.column = [0] * size, [0] * size
        self._compile([(vocabulary[left], vocabulary[right], vocabulary[left + right]) for left, right in merges])
        values = {symbol: value for value, symbol in enumerate(byte_symbols())}
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for label, token in vocabulary.items():
            spelt = bytes(values[symbol] for symbol in label.removesuffix(WORD_END))
            if label.endswith(WORD_END):
                self.final[spelt] = token
            else:
                self.inner[spelt] = token
                for end in range(1, len(spelt)):
                    self.inner.setdefault(spelt[:end], NO_TOKEN)
        self.longest_final = max(map(len, self.final), default=0)

    def _compile(self, merges: list[tuple[int, int, int]]) -> None:
        """Add one gadget after another to the table, which holds eight columns a byte."""
        if len({token for *_, token in merges}) < len(merges):
            raise ValueError("two merges make the same token")
        table = np.full((1024, 128), 255, np.uint8)
        sharing_state, sharing_column = [len(self.state)], [len(self.column)]

        def own(kind: list[int], sharing: list[int], token: int) -> tuple[int, int]:
            """Give the token a row or column that it shares with no other; returns old and new."""
            old = kind[token]
            if sharing[old] > 1:
                sharing[old] -= 1
                kind[token] = len(sharing)
                sharing.append(1)
            return old, kind[token]

        def close(left: int, right: int) -> None:
            old, new = own(self.state, sharing_state, left)
            if new != old:
                table[new] = table[old]
            old, new = own(self.column, sharing_column, right)
            if new != old:
                is_open = table[:, old >> 3] >> (old & 7) & 1
                table[:, new >> 3] &= 255 - ((1 - is_open) << (new & 7))
            new = self.column[right]
            table[self.state[left], new >> 3] &= 255 - (1 << (new & 7))

        for left, right, token in merges:
            if max(len(sharing_state), len(sharing_column)) + 2 > len(table):
                table = np.pad(table, ((0, table.shape[0]), (0, table.shape[1])), constant_values=255)
            for kind, sharing, part in ((self.state, sharing_state, right), (self.column, sharing_column, left)):
                sharing[kind[token]] -= 1
                kind[token] = kind[part]
                sharing[kind[token]] += 1
            close(left, right)
            if left == right:  # Of three equal symbols the first two merge.
                close(left, token)
        packed = table[:len(sharing_state), :(len(sharing_column) + 7) // 8]
        self.width, self.table = packed.shape[1], packed.tobytes()

    def path(self, word: bytes) -> list[int]:
        """Token ids of a word: the one path whose labels spell it.

        Every beginning of the word has one path of its own, so one sweep finds the last arc to each
        position, and the arcs are then read back from the end.
        """
        length, table, column = len(word), self.table, self.column
        arcs, origins, rows = [0] * length, [0] * length, [0] * length
        for start in range(length):
            row = rows[start]
            if length - start <= self.longest_final:
                token = self.final.get(word[start:])
                if token is not None and (not start or table[row + (column[token] >> 3)] >> (column[token] & 7) & 1):
                    tokens = [token]
                    while start:
                        tokens.append(arcs[start])
                        start = origins[start]
                    return tokens[::-1]
            for end in range(start + 1, length):
                token = self.inner.get(word[start:end])
                if token is None:
                    break
                if token != NO_TOKEN and (not start or table[row + (column[token] >> 3)] >> (column[token] & 7) & 1):
                    arcs[end], origins[end], rows[end] = token, start, self.state[token] * self.width
        return []


class WordEncoder(dict):
    """Packed token ids of each word, computed when first met and kept up to a bound."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        packed = self[word] = np.array(self.automaton.path(word.encode()), dtype="<u4").tobytes()
        return packed


class TextEncoder:
    """Encode and decode whole texts as a tokenizer file with word ends and byte symbols says."""

    def __init__(self, specification: dict):
        model = specification["model"]
        vocabulary = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.words = WordEncoder(MergeAutomaton(vocabulary, merges))
        self.special = {t["content"]: t["id"] for t in specification["added_tokens"]}
        self.labels = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for label, token in [*vocabulary.items(), *self.special.items()]:
            self.labels[token] = label
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.split is None or "<|" not in text:
            return self._plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._plain(part)
                        for part in self.split.split(text))

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.words.__getitem__, _WORDS.findall(text.lower())))

    def decode(self, packed: bytes) -> str:
        """The labels of the arcs taken, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def read_specification(path: str) -> str:
    """The tokenizer file at ``path`` as text; a file of a few megabytes on the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _coder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                packed = [encoder.encode(t or "") for t in part.column("body").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(packed, pa.binary()), pa.array(map(encoder.decode, packed), pa.string())],
                    ["row", "tokens", "decoded"])
    return code


def tokenise(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    ``tokenizer`` is the path of a tokenizer file. Its automaton is compiled once and sent to the
    tasks; a Python worker keeps it, and the words it has met, from one task to the next. All rows and columns stay; ``tokens`` (packed
    little-endian unsigned 32-bit ids), ``n_tokens`` and ``decoded`` are added and replace columns
    of those names. Null and empty texts have no tokens and decode to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TextEncoder(json.loads(read_specification(tokenizer))))
    rows = docs.select(packed_row(docs.columns), F.col(text).alias("body"))
    coded = rows.mapInArrow(_coder(shared), schema_beside_row(rows, "tokens binary, decoded string"))
    added = ("tokens", "n_tokens", "decoded")
    return coded.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], "tokens",
                        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), "decoded")


def word_tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
