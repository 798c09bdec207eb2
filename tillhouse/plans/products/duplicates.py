"""Fuzzy matching to detect duplicate product listings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import word_set
from tillhouse.model import DIM_PRODUCT
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.operators.versions import get_current_versions
from tillhouse.sources.warehouse import Warehouse


def product_duplicate_match(
    spark: SparkSession, source: str, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """List pairs of current products whose descriptions have a word-set similarity of at least ``threshold``.

    Matching ignores case, punctuation, word order and differences in the Unicode encoding of accents.
    """
    products = get_current_versions(
        Warehouse(spark, source).read(DIM_PRODUCT.name), DIM_PRODUCT
    )
    descriptions = products.select(DIM_PRODUCT.key, word_set("descricao")).toDF(
        "id", "words"
    )
    return find_similar_pairs(descriptions, threshold).toDF(
        "cod_produto_a", "cod_produto_b", "similaridade"
    )
