"""Projections, filters and other basic DataFrame transformations."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    inline_outer,
    lit,
    raise_error,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from specloom.functions.csv_lines import null_if_missing
from specloom.functions.numbers import (
    finite_or_null,
    nan_to_null,
    parse_double,
    parse_long,
)
from specloom.functions.text import WHITE_SPACE, normalize_text
from specloom.schema import quote_identifier

_FLOAT_TYPES = ("float", "double")
_PARSERS = {"bigint": parse_long, "double": parse_double}


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark size statistics and avoids a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint that has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into downstream filters and lambdas, and evaluates every copy.
    Wrapping the expressions in a generator prevents that.
    """
    return df.select(
        "*",
        inline_outer(
            F.array(struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip a leading byte-order mark and surrounding whitespace from the column names."""
    return df.toDF(
        *[name.removeprefix("\ufeff").strip(WHITE_SPACE) for name in df.columns]
    )


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    existing = set(df.columns)
    return df.select(*[quote_identifier(name) for name in columns if name in existing])


def missing_markers_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace missing-value markers such as ``N/A`` with null in the given columns."""
    return df.withColumns({name: null_if_missing(name) for name in columns})


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype in _FLOAT_TYPES}
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in _FLOAT_TYPES
        }
    )


def coerce_numeric(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Coerce columns to ``bigint`` or ``double`` as declared in ``target_types``. Missing columns are skipped.

    Non-numeric values and NaN become null, as do fractional values in a bigint column.
    """
    dtypes = dict(df.dtypes)
    df = df.withColumns(
        {
            name: nan_to_null(name)
            for name in dtypes
            if dtypes[name] == target_types.get(name) == "double"
        }
    )
    for dtype, parse in _PARSERS.items():
        if columns := [
            name for name in dtypes if dtypes[name] != dtype == target_types.get(name)
        ]:
            # Share one lambda across columns. A copy per column would generate a method too large to JIT-compile.
            strings = F.array(
                *[expr(f"string({quote_identifier(name)})") for name in columns]
            )
            parsed = {
                name: expr(f"_numbers[{index}]") for index, name in enumerate(columns)
            }
            df = (
                df.withColumn("_numbers", transform(strings, parse))
                .withColumns(parsed)
                .drop("_numbers")
            )
    return df


def cast_key(df: DataFrame, key: str) -> DataFrame:
    """Cast a key column to bigint. Fractional values fail the job, since truncation would merge distinct keys."""
    if dict(df.dtypes)[key] == "bigint":
        return df
    text = col(key).cast("string")
    error = raise_error(concat(lit(f"{key} is not a whole 64-bit number: "), text))
    return df.withColumn(
        key, coalesce(parse_long(text), when(parse_double(text).isNotNull(), error))
    )


def drop_blank_keys(df: DataFrame, key: str, lower: bool = False) -> DataFrame:
    """Trim a string key, optionally lowercase it, and drop the rows where it is null or empty."""
    return df.withColumn(key, normalize_text(key, lower)).where(col(key) != "")


def complete_cases(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the rows where all the given numeric columns are non-null and finite."""
    return df.where(
        " AND ".join(
            f"abs(double({quote_identifier(name)})) < double('inf')" for name in columns
        )
    )


def filter_optional(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    ranges: Mapping[str, tuple[int | None, int | None]] | None = None,
) -> DataFrame:
    """Apply equality filters and inclusive integer bounds, skipping any that are ``None``. Supports filter pushdown."""
    for name, value in (equals or {}).items():
        if value is not None:
            df = df.where(col(name) == value)
    for name, bounds in (ranges or {}).items():
        for comparison, bound in zip((">=", "<="), bounds, strict=True):
            if bound is not None:
                # Spark constant-folds a comparison with a bound outside the 64-bit range to true, even for nulls.
                df = df.where(
                    f"{quote_identifier(name)} IS NOT NULL AND {quote_identifier(name)} {comparison} {bound:d}"
                )
    return df


def unpivot_measures(
    df: DataFrame, ids: Sequence[Column | str], measures: Iterable[str]
) -> DataFrame:
    """Unpivot measures to long format: the ids, ``measure`` and ``value``. Non-finite values become null."""
    values = [finite_or_null(name).cast("double").alias(name) for name in measures]
    return df.unpivot(list(ids), values, "measure", "value")


def unpivot_measures_exact(
    df: DataFrame, ids: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Like ``unpivot_measures``, plus a ``tiebreak`` to distinguish and order bigints that round to the same double."""
    dtypes = dict(df.dtypes)
    tiebreaks = {
        name: col(name) if dtypes[name] == "bigint" else lit(0).cast("bigint")
        for name in measures
    }
    cells = [
        struct(
            finite_or_null(name).cast("double").alias("value"),
            tiebreak.alias("tiebreak"),
        ).alias(name)
        for name, tiebreak in tiebreaks.items()
    ]
    return df.unpivot(list(ids), cells, "measure", "cell").select(
        *ids, "measure", "cell.*"
    )


def value_range(df: DataFrame, column: str) -> tuple:
    """Return a column's ``(min, max)``, or ``(None, None)`` if it has no values. Uses Arrow to preserve time zones."""
    return tuple(
        array[0].as_py()
        for array in df.agg(F.min(column), F.max(column)).toArrow().columns
    )


def within_range_of(df: DataFrame, column: str) -> Column:
    """Build a range predicate from a column's min and max in ``df``. The bounds are literals, which allows pushdown."""
    return col(column).between(*value_range(df, column))


def to_json_records(df: DataFrame, key: str) -> DataFrame:
    """Return the key and the full row serialized as ``json_record``. NaN and infinity, invalid in JSON, become null."""
    record = to_json(struct("*"), {"ignoreNullFields": "false"})
    return non_finite_to_null(df).select(key, record.alias("json_record"))
