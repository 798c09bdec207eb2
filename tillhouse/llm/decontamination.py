"""Detection and removal of benchmark contamination in training documents, using only built-in Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each benchmark item produces
n-grams of ``ngram_size`` words, or a single n-gram if it is shorter. The n-gram hashes are broadcast, so documents
are scanned without a shuffle. Only candidate matches are shuffled, and they are then verified word for word, so hash
collisions cannot cause false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from tillhouse.llm.documents import document_key, sanitize_text, exclude_documents
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import materialize

NGRAM_SIZE = 13

# A document is contaminated if at least 1 in N of its words is part of a matching n-gram.
CONTAMINATION_ONE_IN = 20

# Maximum number of 8-byte hashes per broadcast. Larger benchmarks take several passes over the documents.
MAX_BROADCAST_HASHES = 4_000_000

_CAPITALS = "".join(filter(str.isupper, map(chr, range(128))))
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_SEPARATOR_CLASS = "".join(f"\\x{ord(char):02X}" for char in _SEPARATORS)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    ngram_size: int = NGRAM_SIZE,
    one_in: int = CONTAMINATION_ONE_IN,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute the n-gram overlap of each row of ``docs`` with a ``benchmark`` of ``item_id`` and ``text`` columns.

    Returns ``document`` (the document key, with the id in ``document.id``), ``n_words``, ``hit_words`` (zero-based
    positions of the words in any matching n-gram), ``items`` (the matching item ids, as sorted strings) and
    ``contaminated``. Null text has no words, in either table. Items that share an id count as one, and an item
    with a null id still matches but is not listed. An empty benchmark matches nothing.
    """
    ngrams = materialize(_benchmark_ngrams(benchmark, ngram_size))
    counts_by_length = dict(ngrams.groupBy("length").count().collect()) or {
        ngram_size: 0
    }
    lengths = sorted(counts_by_length)
    num_passes = max(1, -(-sum(counts_by_length.values()) // broadcast_hashes))
    tokenized = docs.select(
        document_key(id_column, text_column).alias("document"),
        _split_words(text_column).alias("words"),
    )
    hash_sets = (
        ngrams.select("hash").filter(f"pmod(hash, {num_passes}) = {i}").distinct()
        for i in range(num_passes)
    )
    scans = [
        materialize(_scan(tokenized, hashes, lengths, i == 0))
        for i, hashes in enumerate(hash_sets)
    ]
    verified = join_lookups(
        reduce(DataFrame.union, scans), (ngrams.select("phrase", "items"), ["phrase"])
    )
    spans = verified.selectExpr("*", "if(items IS NULL, 0, start + length) AS stop")
    preceding_window = "PARTITION BY document ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    overlaps = (
        spans.selectExpr(
            "*", f"greatest(start, max(stop) OVER ({preceding_window})) AS fresh"
        )
        .groupBy("document")
        .agg(
            expr("count(n_words) AS copies"),
            expr("max(n_words) AS n_words"),
            expr(
                "sort_array(flatten(collect_list(if(fresh < stop, sequence(fresh, stop - 1), NULL)))) AS hit_words"
            ),
            expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
        )
    )
    contaminated_expr = f"size(hit_words) > 0 AND {one_in}L * size(hit_words) >= n_words AS contaminated"
    row_overlaps = overlaps.withColumn("copy", expr("explode(sequence(1, copies))"))
    return row_overlaps.selectExpr(
        "document", "n_words", "hit_words", "items", contaminated_expr
    )


def drop_contaminated(
    docs: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents that :func:`find_overlaps` flagged as contaminated. Other rows are unchanged."""
    return exclude_documents(
        docs, overlaps.filter("contaminated").select("document"), id_column, text_column
    )


def remove_overlaps(
    docs: DataFrame,
    overlaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the words matched by :func:`find_overlaps`, and their trailing separators, from each document."""
    matches = materialize(
        overlaps.filter("size(hit_words) > 0")
        .select("document", "hit_words")
        .distinct()
    )
    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("document"),
        struct("*").alias("row"),
        col(text_column).alias("text"),
    )
    tokens = regexp_extract_all(
        "text", lit(f"[^{_SEPARATOR_CLASS}]++[{_SEPARATOR_CLASS}]*+"), 0
    )
    joined = join_lookups(keyed_docs, (matches, ["document"])).withColumn(
        "units", when(col("hit_words").isNotNull(), tokens)
    )
    unmatched_tokens = expr(
        "transform(array_except(sequence(0, size(units) - 1), hit_words), position -> units[position])"
    )
    cleaned_text = concat(
        regexp_extract("text", f"^[{_SEPARATOR_CLASS}]*+", 0),
        array_join(unmatched_tokens, ""),
    )
    text = when(col("units").isNull(), col("text")).otherwise(cleaned_text)
    return joined.select(col("row").withField(text_column, text).alias("row")).select(
        "row.*"
    )


def _split_words(text_column: str) -> Column:
    normalized = translate(
        sanitize_text(text_column),
        _CAPITALS + _SEPARATORS,
        _CAPITALS.lower() + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per distinct n-gram, with its ``phrase``, ``length``, ``hash`` and ``items``."""
    items = benchmark.select(
        col("item_id").cast("string"), _split_words("text").alias("words")
    ).filter("size(words) > 0")
    starts = items.selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {ngram_size}, 0))) AS start"
    )
    ngrams = starts.selectExpr(
        "item_id", f"slice(words, start + 1, {ngram_size}) AS words"
    )
    distinct_ngrams = ngrams.groupBy("words").agg(
        expr("sort_array(collect_set(item_id)) AS items")
    )
    return distinct_ngrams.selectExpr(
        "array_join(words, ' ') AS phrase",
        "size(words) AS length",
        "xxhash64(words) AS hash",
        "items",
    )


def _scan(
    tokenized: DataFrame,
    hashes: DataFrame,
    lengths: list[int],
    include_word_count: bool,
) -> DataFrame:
    """Return the document n-grams whose hash is in ``hashes``, each with its ``phrase``.

    With ``include_word_count``, each document's first n-gram is also returned with ``n_words`` set, which avoids
    tokenizing every text a second time.
    """
    ngrams = (
        tokenized.withColumn("length", explode(lit(lengths)))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - length, 0))) AS start"
        )
        .join(
            broadcast(hashes),
            expr("xxhash64(slice(words, start + 1, length)) = hash"),
            "left",
        )
    )
    is_count_row = f"{include_word_count} AND start = 0 AND length = {lengths[0]}"
    return ngrams.filter(f"hash IS NOT NULL OR {is_count_row}").selectExpr(
        "document",
        "start",
        "least(length, size(words)) AS length",
        "if(hash IS NULL, NULL, array_join(slice(words, start + 1, length), ' ')) AS phrase",
        f"if({is_count_row}, bigint(size(words)), NULL) AS n_words",
    )
