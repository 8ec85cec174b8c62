"""Packing document pieces into training sequences with little padding and no further splitting."""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, concat, crc32, expr, lit, struct, when

from specloom.llm.batches import Batches, map_batches
from specloom.llm.corpus import save
from specloom.llm.packing_plan import MAX_DEPTH, Plan, plan_packing
from specloom.llm.tokenizing import tokenize_into_pieces
from specloom.operators.ordering import add_row_id, collect_list_ordered

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, packing pieces contiguously according to their ``length``.

    Existing columns with those two names are replaced; all others are preserved. Pieces of equal length are assigned
    in ``keys`` order, and duplicate rows each get their own slot. Raises ``ValueError`` if a length is null, below 1
    or above ``capacity``. Only the length histogram is collected, and only the resulting plan is broadcast.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = save(pieces.select(struct("*").alias("row")), "pieces")
    valid_length = when(col("row.length").between(1, capacity), col("row.length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])

    slots = pieces.sparkSession.sparkContext.broadcast(
        _Slots.of(plan_packing(histogram, max_depth))
    )
    ranked = add_row_id(
        pieces, "rank", [col("row")[name] for name in ("length", *keys)]
    )
    packed = map_batches(
        ranked,
        _place,
        f"{pieces.schema.toNullable().toDDL()}, sequence_id long, offset long",
        slots,
    )
    return packed.select("row.*", "sequence_id", "offset")


def packing_manifest(
    docs: DataFrame, tokenizer_path: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return each piece's sequence and offset. Token ids are reduced to a checksum first to avoid shuffling them."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate binary ``ids`` per ``sequence_id``, with ``doc_ids`` and ``lengths`` marking the attention blocks."""
    sequences = packed.groupBy("sequence_id").agg(
        collect_list_ordered(struct("doc_id", "length", "ids"), "offset").alias("all")
    )
    ids = aggregate("all.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        expr("all.doc_id doc_ids"),
        expr("all.length lengths"),
    )


class _Slots(NamedTuple):
    """Lookup table of (pattern, length) entries, sorted by length. Each covers the pieces starting at ``first_rank``."""

    first_rank: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    per_sequence: np.ndarray

    @classmethod
    def of(cls, plan: Plan) -> "_Slots":
        entries, sequence_id = [], 0
        for pattern, repeats in plan:
            offset = 0
            for length, group in groupby(pattern):
                count = len(list(group))
                entries.append((length, sequence_id, offset, count, count * repeats))
                offset += count * length
            sequence_id += repeats
        *columns, piece_counts = np.array(sorted(entries), np.int64).reshape(-1, 5).T
        return cls(np.cumsum(piece_counts) - piece_counts, *columns)


def _place(batches: Batches, shared: Broadcast):
    slots = shared.value
    for batch in batches:
        ranks = batch["rank"].to_numpy()
        entry_idx = slots.first_rank.searchsorted(ranks, "right") - 1
        repeat_idx, slot_idx = np.divmod(
            ranks - slots.first_rank[entry_idx], slots.per_sequence[entry_idx]
        )
        offsets = slots.first_offset[entry_idx] + slot_idx * slots.length[entry_idx]
        yield batch["row"], slots.first_sequence[entry_idx] + repeat_idx, offsets
