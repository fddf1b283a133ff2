"""Token ids of documents, packed into rows of one length for training.

Documents are split where they are longer than a row; nothing is cut off. Each task packs the pieces it reads by
best-fit decreasing: the longest first, each into the fullest row that still takes it. A segment tree
over free capacities finds that row in a few steps.
"""

from __future__ import annotations

import base64
import os
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.sources.tables import load_table

ROW_TOKENS = 2048
#: Tokens that a task packs together; more give slightly fuller rows for more memory.
PACKED_TOGETHER = 4_000_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Capacities:
    """Which free capacities, from 0 to ``most``, some row has: a segment tree of counts."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def least(self, needed: int) -> int | None:
        """The smallest capacity in use that is at least ``needed``."""
        node = needed + self.leaves
        if self.counts[node]:
            return needed
        while node > 1:  # up to the first subtree on the right that has any, then down its left side
            if not node & 1 and self.counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.counts[2 * node])
                return node - self.leaves
            node >>= 1
        return None


def best_fit(lengths: list[int], row: int) -> list[list[int]]:
    """Pieces (by index) of each row, none above ``row`` in total."""
    rows: list[list[int]] = []
    free: dict[int, list[int]] = defaultdict(list)
    capacities = Capacities(row)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        capacity = capacities.least(lengths[piece])
        if capacity is None:
            capacity, place = row, len(rows)
            rows.append([])
        else:
            place = free[capacity].pop()
            capacities.add(capacity, -1)
        rows[place].append(piece)
        free[capacity - lengths[piece]].append(place)
        capacities.add(capacity - lengths[piece], 1)
    return rows


def packed_rows(pieces: list[tuple], row: int, end: int, schema: pa.Schema) -> pa.RecordBatch:
    """Rows of the result from pieces (doc_id, number, ids)."""
    out = defaultdict(list)
    for chosen in best_fit([len(p[2]) for p in pieces], row):
        lengths = [len(pieces[i][2]) for i in chosen]
        ids = np.full(row, end, np.uint16 if end < 1 << 16 else np.uint32)
        ids[: sum(lengths)] = np.concatenate([pieces[i][2] for i in chosen])
        positions = np.concatenate([np.arange(n, dtype=np.int32) for n in (*lengths, row - sum(lengths))])
        out["ids"].append(ids.tobytes())
        out["segment_ends"].append([0, *np.cumsum(lengths).tolist()])
        out["positions"].append(positions.tobytes())
        out["doc_ids"].append([pieces[i][0] for i in chosen])
        out["pieces"].append([pieces[i][1] for i in chosen])
    return pa.RecordBatch.from_pydict({name: out[name] for name in schema.names}, schema)


def packed(documents: DataFrame, ranks: dict[bytes, int], row: int = ROW_TOKENS, together: int = PACKED_TOGETHER) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into rows of ``row`` token ids.

    Columns: ``ids`` (little-endian, 2 bytes each if the vocabulary allows, else 4), ``segment_ends`` (cumulative
    lengths from 0), ``positions`` (4 bytes each, from 0 again in every segment), and for each segment its document in
    ``doc_ids`` and number within the document in ``pieces``. Every document ends with the id after the
    vocabulary's last, which also fills rows up. NULL texts are left out; an empty text is just its end.
    """
    end = max(ranks.values()) + 1
    id_type = documents.schema["doc_id"].dataType
    schema = T.StructType(
        [T.StructField("ids", T.BinaryType()), T.StructField("segment_ends", T.ArrayType(T.IntegerType())), T.StructField("positions", T.BinaryType()),
         T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("pieces", T.ArrayType(T.IntegerType()))]
    )
    arrow_id = pa.string() if isinstance(id_type, T.StringType) else pa.int32() if isinstance(id_type, T.IntegerType) else pa.int64()
    arrow = pa.schema([("ids", pa.binary()), ("segment_ends", pa.list_(pa.int32())), ("positions", pa.binary()), ("doc_ids", pa.list_(arrow_id)), ("pieces", pa.list_(pa.int32()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pieces, held = tokenizer(ranks), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if not text.is_valid:
                    continue
                ids = np.array([*encoding.encode_ordinary(text.as_py()), end], np.uint32)
                pieces += [(doc_id, i // row, ids[i : i + row]) for i in range(0, len(ids), row)]
                held += len(ids)
                if held >= together:
                    yield packed_rows(pieces, row, end, arrow)
                    pieces, held = [], 0
        if pieces:
            yield packed_rows(pieces, row, end, arrow)

    return documents.select("doc_id", "text").mapInArrow(pack, schema)


def packed_with(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``packed`` with the default vocabulary from ``tokenizer_dir``, or else from the folder that TOKENIZER_DIR names."""
    return packed(documents, read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed token ids."""
    return packed_with(load_table(spark, folder, "documents"))


# Ship this module's code with its functions, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
