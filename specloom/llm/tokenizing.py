"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from specloom.llm.batches import Batches, iter_chunks, map_batches
from specloom.llm.corpus import to_keyed_texts
from specloom.llm.encoder import ID_TYPE, Encoder
from specloom.llm.vocabularies import read_vocabulary_file


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and ``ids``.

    Each text is encoded without adding the tokenizer's special tokens, then ``end_id`` is appended, so a null or
    empty text yields one single-token piece. A document is split only if it exceeds ``max_length`` ids, into full
    pieces and a remainder. ``ids`` is binary, packed as little-endian uint32. Duplicate rows yield duplicate pieces.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary_file(tokenizer_path)
    )
    texts = to_keyed_texts(docs).select("doc.doc_id", "text")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts, _tokenize, schema, definition, end_id, max_length)


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> Encoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _tokenize(batches: Batches, definition: Broadcast, end_id: int, max_length: int):
    encoder = _get_encoder(definition.value)
    for chunk in iter_chunks(batches):
        pieces = []
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(),
            encoder.encode(chunk["text"].to_pylist()),
            strict=True,
        ):
            ids = np.append(ids, ID_TYPE.type(end_id))
            for piece_index, start in enumerate(range(0, len(ids), max_length)):
                piece_tokens = ids[start : start + max_length]
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        len(piece_tokens),
                        piece_tokens.tobytes(),
                    )
                )
        yield list(zip(*pieces))
