"""Read and write token ids as ORC files sorted by document id.

ORC stores all token ids of a stripe in one run-length encoded integer stream, and stripes can be read in parallel.
Files, stripes and row groups each record min/max statistics for their range of document ids, and row groups also
have a Bloom filter, so point lookups decode little unrelated data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, xxhash64

from tillhouse.llm.documents import utf8_bytes
from tillhouse.llm.tokenizing import token_ids
from tillhouse.operators.ordering import with_running_total
from tillhouse.sources.scratch import materialize

SCHEMA = "doc_id bigint, text_hash bigint, n_tokens bigint, token_ids array<int>"
FILE_ORDER = ("doc_id", "text_hash")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    stripe_bytes: int = 16 * 2**20,
    row_group_size: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append ``eos_id`` and write one row per input row to the new directory ``path``.

    Document ids must be integers. A null or empty text is stored as ``eos_id`` alone. Null ids sort first, and ties
    are broken by ``text_hash``. Sorting happens before tokenization because texts are smaller to shuffle than tokens.
    """
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        xxhash64(utf8_bytes(text_column)).alias("text_hash"),
        col(text_column).alias("text"),
    )
    sorted_texts = texts.repartitionByRange(*FILE_ORDER).sortWithinPartitions(
        *FILE_ORDER
    )
    tokenized = sorted_texts.withColumn(
        "token_ids", token_ids(docs.sparkSession, "text", tokenizer_path, eos_id)
    )
    orc_options = {
        "compression": "zstd",
        # Format 0.12 uses RLE v2, and the COMPRESSION strategy packs ids to their exact bit width.
        "orc.write.format": "0.12",
        "orc.encoding.strategy": "COMPRESSION",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_group_size,
        "orc.create.index": "true",
        "orc.row.index.stride": row_group_size,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    output_df = tokenized.selectExpr(
        *FILE_ORDER, "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )
    output_df.write.options(**orc_options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files. Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters."""
    return spark.read.schema(SCHEMA).orc(path)


def with_token_offsets(tokens_df: DataFrame) -> DataFrame:
    """Add ``start``, the number of tokens stored before each row, which is its offset in the corpus token stream.

    ``tokens_df`` must hold all rows from :func:`read_token_files`. This sorts it, so drop ``token_ids`` if possible.
    """
    rows = materialize(
        tokens_df.select(*FILE_ORDER, "n_tokens", struct("*").alias("row"))
    )
    totals = with_running_total(rows, FILE_ORDER, "n_tokens")
    return totals.select(
        col("row").withField("start", expr("running - n_tokens")).alias("row")
    ).select("row.*")
