"""Helpers shared by all operators for identifying documents and processing their text in batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import slice_by_bytes
from tillhouse.operators.joins import can_broadcast
from tillhouse.sources.scratch import materialize

# Maximum bytes of text a task processes at once, to bound memory use. A larger document gets its own slice.
SLICE_BYTES = 4 * 2**20


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def utf8_bytes(column: str) -> Column:
    """Cast the text to binary, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document join key that stays correct and avoids skew when ids are null or duplicated."""
    return struct(
        col(id_column).alias("id"), xxhash64(utf8_bytes(text_column)).alias("text_hash")
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    texts: Column,
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to non-null ``texts`` in slices of ``max_bytes``, producing one value per text."""

    def apply_to_slices(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in slice_by_bytes(values, max_bytes)]
        )
        # Python workers are reused across tasks, and Arrow's pool would otherwise hold memory that NumPy needs next.
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(apply_to_slices, result_type)(texts)


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the documents whose :func:`document_key` is not in the single-column DataFrame ``excluded_keys``.

    If the keys are small enough to broadcast, the anti join shuffles no text.
    """
    keys = materialize(excluded_keys.toDF("unwanted"))
    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("document"), struct("*").alias("row")
    )
    filtered = keyed_docs.join(
        broadcast(keys) if can_broadcast(keys) else keys,
        expr("document = unwanted"),
        "anti",
    )
    return filtered.select("row.*")
