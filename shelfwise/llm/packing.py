"""Packing of tokenised documents into training sequences of equal cost.

Every document becomes token ids and one end id.  Stretches of ``capacity`` ids
fill sequences of their own.  What remains of each document is placed by
descending length into the sequence with the lowest estimated cost, linear in
tokens plus quadratic in each piece for attention; a piece that exceeds the
room left there fills it and goes on in the next one.  A group of documents gets
as few sequences as hold its ids, so it pads less than one sequence in total.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's marker between texts, one token also where a text itself holds it, and its id.
MARKER, MARKER_ID = "<|endoftext|>", 50_256
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_OTHER_SPACE = re.compile(r"[^\S \n]")
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder(dict):
    """Token ids (little-endian 32-bit) of texts, remembered by word.

    A single space between two visible characters always opens a new token, so
    the stretches between such spaces are encoded on their own.
    """

    def __init__(self, ranks_path: str, remembered: int = 400_000):
        import tiktoken

        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.remembered = remembered

    def plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
        ids = self[word] = self.plain(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if MARKER in text:
            return np.array([MARKER_ID], "<u4").tobytes().join(map(self.encode, text.split(MARKER)))
        odd = (text[:1] == " " or text[-1:] == " " or "  " in text or " \n" in text or "\n " in text
               or _OTHER_SPACE.search(text))
        first, *rest = _INNER_SPACE.split(text) if odd else text.split(" ")
        return self.plain(first) + b"".join([self[word] for word in rest])


_encoders: dict[str, WordEncoder] = {}


def encoder(ranks_path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary, loaded once."""
    if ranks_path not in _encoders:
        _encoders[ranks_path] = WordEncoder(ranks_path)
    return _encoders[ranks_path]


def pack(lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1 / 2048
         ) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence, offset) for each piece."""
    pieces, left, sequence = [], [], 0
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            pieces.append((document, start, capacity, sequence, 0))
            sequence += 1
        if whole < length:
            left.append((length - whole, document, whole))
    left.sort(key=lambda x: (-x[0], x[1]))
    count = -(-sum(x[0] for x in left) // capacity)
    open_sequences = [(0.0, sequence + i, 0) for i in range(count)]
    for length, document, start in left:
        while length:
            cost, at, used = heapq.heappop(open_sequences)
            size = min(length, capacity - used)
            pieces.append((document, start, size, at, used))
            if used + size < capacity:
                heapq.heappush(open_sequences, (cost + linear * size + quadratic * size * size, at, used + size))
            start, length = start + size, length - size
    return pieces


def pack_documents(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1, group_tokens: int = 4_000_000) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` ids.

    One row per piece: document, first id within it, length, the ids as
    little-endian 32-bit integers, the document's ids in all, sequence and offset
    there.  A null or empty text is the end id alone.  A repeated row is packed
    again; a null id stays null.  Each task packs its documents in groups of about
    ``group_tokens`` ids, so memory is bounded and nothing is shuffled.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(ranks_path).encode, np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33

        def packed(keys: list, ids: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            pieces = pack([len(x) // 4 for x in ids], capacity)
            for at in range(0, len(pieces), 8192):
                document, start, length, number, offset = zip(*pieces[at:at + 8192])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[d] for d in document], pa.int64()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()),
                     pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(document, start, length)], pa.binary()),
                     pa.array([len(ids[d]) // 4 for d in document], pa.int64()),
                     pa.array(np.array(number, np.int64) + sequence), pa.array(offset, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += max((p[3] for p in pieces), default=-1) + 1

        keys, ids, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                ids.append(encode((text.as_py() or b"").decode("utf-8", "replace")) + end)
                size += len(ids[-1]) // 4
                if size >= group_tokens:
                    yield from packed(keys, ids)
                    keys, ids, size = [], [], 0
        if keys:
            yield from packed(keys, ids)

    return documents.select(F.col(id_col).cast("long").alias("doc_id"),
                            F.col(text_col).cast("binary").alias("text")).mapInArrow(apply, PIECES)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
