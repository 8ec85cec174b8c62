"""Running Python over Arrow batches, a bounded amount of data at a time."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from specloom.llm.arrays import slice_by_size, find_runs

Batches = Iterable[pa.RecordBatch]
Featurizer = Callable[[list[str]], Iterable[np.ndarray]]

# Arrays derived from this much text still fit in a processor's cache.
CHUNK_BYTES = 2**17

_WHITESPACE_PATTERN = re.compile(r"\s", re.ASCII)


def map_batches(
    df: DataFrame, work: Callable[..., Iterable[Sequence]], schema: str, *arguments
) -> DataFrame:
    """Run ``work(batches, *arguments)`` on every partition. It yields lists of columns in the order of ``schema``."""
    _add_package_to_worker_path(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in work(batches, *arguments):
            typed = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(typed, schema=fields)

    run.__name__ = work.__name__
    return df.mapInArrow(run, struct)


def _to_arrow_array(column: Sequence, kind: pa.DataType) -> pa.Array:
    if isinstance(column, np.ndarray) and column.dtype == np.uint64:
        column = column.view(np.int64)
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Let the workers of a local session import this package from where it lies. A cluster gets it by --py-files."""
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    known = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if context.master.startswith("local") and root not in known:
        context.environment["PYTHONPATH"] = os.pathsep.join([*known, root])


def iter_chunks(
    batches: Batches, column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``limit`` bytes in ``column``. A longer value stands alone."""
    for batch in batches:
        for rows in slice_by_size(byte_lengths(batch[column]) + 1, limit):
            yield batch[rows]


def iter_sections(
    text: AnyStr, ending: re.Pattern = _WHITESPACE_PATTERN, size: int = CHUNK_BYTES
) -> Iterator[AnyStr]:
    """A text in one or more parts. Each runs for ``size`` characters, and on to the end of the next ``ending``."""
    start = 0
    while found := ending.search(text, start + size):
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


def iter_blocks(
    texts: Sequence[str],
    ending: re.Pattern = _WHITESPACE_PATTERN,
    size: int = CHUNK_BYTES,
) -> Iterable[Sequence[str]]:
    """The texts of one of the `chunks` all at once, or if one stands alone, each of its `sections` in its place."""
    return (
        ([section] for section in iter_sections(texts[0], ending, size))
        if len(texts) == 1
        else [texts]
    )


def rebatch_by_key(
    batches: Batches, key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows that are clustered by ``key`` into batches of up to ``max_rows`` that split no group."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        starts, sizes = find_runs(held[key].to_numpy())
        cuts = [starts[groups.start] for groups in slice_by_size(sizes, max_rows)] or [
            0
        ]
        yield from (held[start:stop] for start, stop in zip(cuts, cuts[1:]))
        held = held[cuts[-1] :]
    if held:
        yield held


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The size of each text or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def concat_bytes(values: pa.Array) -> bytes:
    """Binary values, one after another."""
    return b"".join(values.to_pylist())


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Consecutive ``values`` nested into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths, dtype=int)), pa.int32()), values
    )


def count_features(
    texts: DataFrame, features: Featurizer, n_features: int
) -> np.ndarray:
    """How often ``features`` names each number below ``n_features``, over the ``text`` of all rows.

    Each task adds up its own counts first, so neither the shuffle per task nor the result grows with the corpus.
    """
    partial = map_batches(
        texts.select("text"),
        _count_features,
        "feature int, n bigint",
        features,
        n_features,
    )
    totals = partial.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_features, np.int64)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_features(batches: Batches, features: Featurizer, n_features: int):
    counts = np.zeros(n_features, np.int64)
    for chunk in iter_chunks(batches):
        for named in features(chunk["text"].to_pylist()):
            np.add.at(counts, named, 1)
    seen = np.flatnonzero(counts)
    yield seen, counts[seen]
