"""DataFrame helpers for adding result columns to documents while preserving their other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from rollcall.operators.joins import is_small, split_by_candidate_keys
from rollcall.storage.scratch import materialize, staged

Stage = Callable[[DataFrame], DataFrame]

# ID tables compress well, so a join's hash table can be many times their size on disk.
_MAX_BROADCAST_BYTES = 4 * 1024 * 1024
# Keys with more rows than this are salted. The bucket size grows with the table so the hot keys can be broadcast.
_MIN_BLOCK_ROWS = 20_000
_MAX_SPLIT_GROUPS = 200_000


@contextmanager
def staging() -> Iterator[Stage]:
    """Yield a function that materializes DataFrames in shared scratch storage until the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df.sparkSession, df))


def lookup(materialized_df: DataFrame) -> DataFrame:
    """Prepare a materialized DataFrame for use as the right side of a join.

    It is broadcast if its files are small. Otherwise both sides are shuffled, and since neither is the output
    of an aggregate, adaptive query execution can split skewed partitions.
    """
    return (
        broadcast(materialized_df)
        if is_small(materialized_df, _MAX_BROADCAST_BYTES)
        else materialized_df
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def row_key() -> dict[str, Column]:
    """Return the composite key that identifies a row, even when ``doc_id`` is not unique."""
    return {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row_key`` columns and text of rows with a non-null ``doc_id``."""
    key_cols = (column.alias(name) for name, column in row_key().items())
    return docs.filter(col("doc_id").isNotNull()).select(
        *key_cols, text_or_empty().alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is used for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is passed through a generator (``explode``) so Spark does not recompute it for each filter on a field.
    """
    temp_col = f"fields_{uuid4().hex}"
    with_struct = df.select("*", explode(array(struct_col)).alias(temp_col))
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_annotations(
    df: DataFrame,
    annotations_df: DataFrame,
    on: Mapping[str, Column],
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left-join annotations and add the columns that ``build_fields`` derives from each row's annotation struct.

    The struct is null for unmatched rows. ``annotations_df`` must be materialized and unique on the join keys in
    ``on``. The join is null-safe. If the annotations are too large to broadcast, ``df`` is scanned twice so that
    only rows likely to match are shuffled.
    """
    annotation_col, hash_col = (
        f"{prefix}_{uuid4().hex}" for prefix in ("note", "hash")
    )
    annotation = col(annotation_col)
    struct_df = annotations_df.select(struct("*").alias(annotation_col))
    join_conditions = [annotation[key].eqNullSafe(value) for key, value in on.items()]
    if is_small(annotations_df, _MAX_BROADCAST_BYTES):
        joined = df.join(broadcast(struct_df), join_conditions, "left")
    else:
        keyed_df = df.withColumn(hash_col, xxhash64(*on.values()))
        candidate_df, unmatched_df = split_by_candidate_keys(
            keyed_df, annotations_df.select(xxhash64(*on).alias(hash_col)), hash_col
        )
        joined = candidate_df.join(struct_df, join_conditions, "left").union(
            unmatched_df.withColumn(annotation_col, lit(None))
        )
    return with_struct_fields(joined, build_fields(annotation)).drop(
        annotation_col, hash_col
    )


def join_skewed_annotations(
    docs: DataFrame,
    annotations_df: DataFrame,
    on: Mapping[str, Column],
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Like ``join_annotations``, but for join keys that may be arbitrarily skewed.

    If the annotations are too large to broadcast, hot keys are salted and their annotations replicated for each salt.
    """
    if is_small(annotations_df, _MAX_BROADCAST_BYTES):
        return join_annotations(docs, annotations_df, on, build_fields)
    rows_per_salt = max(_MIN_BLOCK_ROWS, docs.count() // _MAX_SPLIT_GROUPS)
    key_hash = xxhash64(*on.values())
    salt_col = f"block_{uuid4().hex}"
    salt_counts = docs.groupBy(key_hash.alias("group")).agg(
        ceil(count("*") / rows_per_salt).alias("blocks")
    )
    hot_keys = materialize(salt_counts.filter(col("blocks") > 1).repartition(1))

    def assign_salt(hot_key: Column) -> Column:
        return struct(
            pmod(
                xxhash64(*row_key().values()), coalesce(hot_key["blocks"], lit(1))
            ).alias(salt_col)
        )

    def list_salts(hot_key: Column) -> Column:
        return struct(
            sequence(lit(0), coalesce(hot_key["blocks"], lit(1)) - 1).alias(salt_col)
        )

    salted_docs = join_annotations(docs, hot_keys, {"group": key_hash}, assign_salt)
    salted_annotations = join_annotations(
        annotations_df, hot_keys, {"group": xxhash64(*on)}, list_salts
    ).withColumn(salt_col, explode(salt_col))
    return join_annotations(
        salted_docs,
        materialize(salted_annotations),
        {**on, salt_col: col(salt_col)},
        build_fields,
    ).drop(salt_col)
