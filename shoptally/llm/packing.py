"""Pack tokenised documents into training sequences using best-fit decreasing.

Only documents longer than a sequence are split, into full-length pieces and a remainder. The pieces
are hash-partitioned into shards of roughly a thousand sequences, Spark sorts each shard by
descending length, and a single pass assigns each piece to the best-fitting open sequence (Ding et
al., "Fewer truncations improve language modeling", 2024). Sharding costs about one extra sequence
per shard compared with a single packer.
"""

import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    utf8_bytes,
)
from shoptally.llm.batches import slice_batches
from shoptally.llm.columns import select_id_and_text
from shoptally.llm.tokenization import ID_TYPE, TextEncoder

# The encoder's word cache only pays off when a task processes a lot of text in large slices.
_TEXT_BYTES_PER_TASK = 128 * 2**20
_TEXT_BYTES_PER_SLICE = 12 * 2**20
_SHARD_SHIFT = 32

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    eos_id: int = 2,
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and pack into sequences of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (position in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian 32-bit integers), ``sequence_id`` and ``offset``
    (position in the sequence). A null or empty text yields one piece containing only ``eos_id``.
    Every row is packed regardless of its id, and ties are broken by content, so the result does not
    depend on how the input is partitioned.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one id")
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _TEXT_BYTES_PER_TASK,
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_and_split(batches):
        # Each task has one core, so the tokenizer does not need its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TextEncoder(tokenizer_json)
        for batch in slice_batches(batches, _TEXT_BYTES_PER_SLICE):
            yield _split_into_pieces(
                batch["doc_id"], encoder.encode(batch["text"]), capacity, eos_id
            )

    shard = F.pmod(F.xxhash64("doc_id", "start", "ids"), 1 + total_bytes // shard_bytes)
    pieces = (
        texts.coalesce(n_tasks)
        .mapInArrow(encode_and_split, _PIECE_SCHEMA)
        .withColumn("shard", shard)
    )
    sorted_pieces = pieces.repartition("shard").sortWithinPartitions(
        "shard", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
    )
    return sorted_pieces.mapInArrow(
        lambda batches: _pack_pieces(batches, capacity),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces by ``sequence_id``, returning ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))
        ).alias("parts"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.repeat(
        F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int")
    )
    token_ids = F.unhex(F.concat(F.array_join("parts.ids", ""), padding))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        token_ids.alias("ids"),
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by free space using a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return the sequence index and offset."""
        if self._largest[1] >= length:
            free_space = self._tightest_room(length)
            sequence = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self._capacity
            sequence = self._opened
            self._opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence)
            self._refresh(free_space - length)
        return sequence, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        largest = free_space if self._with_room[free_space] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            largest = max(largest, self._largest[node ^ 1])
            node //= 2


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, eos_id: int
) -> pa.RecordBatch:
    """Append ``eos_id`` to each document and split it into full-length pieces and a remainder."""
    eos = pa.scalar(np.array(eos_id, ID_TYPE).tobytes(), token_ids.type)
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(token_ids, eos, pa.scalar(b"", token_ids.type))
    )
    token_counts = np.diff(offsets) // ID_TYPE.itemsize
    piece_counts = -(-token_counts // capacity)
    rows = parent_indices(piece_counts)
    starts = capacity * concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[rows] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[rows],
            "ids": to_binary_array(
                sizes_to_offsets(lengths * ID_TYPE.itemsize), data
            ).cast(pa.binary()),
        }
    )


def _pack_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Add ``sequence_id`` and ``offset`` to pieces already sorted by shard and descending length."""
    current_shard = packer = None
    for batch in batches:
        assignments = np.empty((2, len(batch)), np.int64)
        pieces = zip(batch["shard"].tolist(), batch["length"].tolist())
        for row, (shard, length) in enumerate(pieces):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity)
            sequence, offset = packer.place(length)
            assignments[:, row] = shard << _SHARD_SHIFT | sequence, offset
        packed = batch.drop_columns("shard").append_column(
            "sequence_id", pa.array(assignments[0])
        )
        yield packed.append_column("offset", pa.array(assignments[1]))
