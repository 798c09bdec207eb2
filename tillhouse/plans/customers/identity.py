"""Customer identity resolution and PII masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, year

from tillhouse.functions.text import normalize_email, digits_only, pseudonymize
from tillhouse.model import DIM_CUSTOMER
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

MASTER_CODES = "cliente_mestre"
MASKED_CUSTOMERS = "dim_cliente_mascarada"

TRIAL_SECRET = "demo"
"""For dry runs only: anyone who knows the secret can run a dictionary attack on the tokens."""


def build_shared_identifier_edges(customers_df: DataFrame) -> DataFrame:
    """Build an edge from each customer code to the lowest code with the same usable tax ID or email address.

    This gives the same connected components as linking all pairs, with at most one edge per code and identifier.
    """
    normalized_df = customers_df.select(
        DIM_CUSTOMER.key,
        digits_only("cpf").alias("tax_id"),
        normalize_email("email").alias("address"),
    )
    # Ignore placeholders shared by unrelated customers: 11 identical digits, or an email without an @.
    tax_id_sql = "if(length(tax_id) = 11 AND tax_id != repeat(left(tax_id, 1), 11), tax_id, NULL)"
    email_sql = "if(contains(address, '@'), address, NULL)"
    identifiers_df = normalized_df.selectExpr(
        DIM_CUSTOMER.key, f"explode(array({tax_id_sql}, {email_sql})) AS identifier"
    )
    identifiers_df = materialize(identifiers_df.filter("identifier IS NOT NULL"))
    shared_ids_df = materialize(
        identifiers_df.groupBy("identifier")
        .agg(
            F.min(DIM_CUSTOMER.key).alias("lowest"),
            F.max(DIM_CUSTOMER.key).alias("highest"),
        )
        .filter("lowest < highest")
    )
    return (
        join_lookups(identifiers_df, (shared_ids_df, ["identifier"]))
        .filter(f"lowest < {DIM_CUSTOMER.key}")
        .select(DIM_CUSTOMER.key, "lowest")
    )


def customer_identity_resolution(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Map each customer code to the same person's lowest code (``cod_mestre``) and write the mapping.

    Codes belong to the same person if any of their loaded or staged versions share a tax ID or email address,
    either directly or transitively through other codes.
    """
    columns = (DIM_CUSTOMER.key, "cpf", "email")
    existing_df = (
        Warehouse(spark, warehouse or source)
        .read(DIM_CUSTOMER.name)
        .selectExpr(*columns)
    )
    customers_df = existing_df.union(
        read_extract(spark, source, DIM_CUSTOMER.extract.name).selectExpr(*columns)
    )
    components_df = connected_components(
        build_shared_identifier_edges(customers_df)
    ).toDF(DIM_CUSTOMER.key, "cod_mestre")
    component_sizes_df = components_df.groupBy("cod_mestre").agg(
        expr("count(*) + 1 AS codigos")
    )
    master_codes_df = (
        customers_df.select(DIM_CUSTOMER.key)
        .distinct()
        .join(components_df, DIM_CUSTOMER.key, "left")
        .withColumn("cod_mestre", coalesce("cod_mestre", DIM_CUSTOMER.key))
    )
    resolved_df = join_lookups(
        master_codes_df, (component_sizes_df, ["cod_mestre"]), profile=components_df
    ).fillna({"codigos": 1})
    return Warehouse.for_output(spark, target).table(MASTER_CODES).replace(resolved_df)


def mask_customer_data(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    secret: str = TRIAL_SECRET,
) -> DataFrame:
    """Publish the customer dimension for non-production use, with PII reduced to an initial, tokens and a birth year.

    Tax IDs and emails are tokenized deterministically, so the copy still supports joins and deduplication. The
    attribute hash is omitted because it could be used to verify guesses of the plaintext values.
    """
    if not secret or (target and secret == TRIAL_SECRET):
        raise ValueError("masking needs a secret of your own")
    versions_df = Warehouse(spark, source).read(DIM_CUSTOMER.name)
    # Pass the secret as a scalar subquery: a literal would appear in the query plan, which is written to logs.
    secret_key = spark.createDataFrame(
        spark.sparkContext.parallelize([(secret,)], 1), "secret string"
    ).scalar()
    masked_df = versions_df.select(
        DIM_CUSTOMER.sk,
        DIM_CUSTOMER.key,
        expr("concat(left(nullif(trim(nome), ''), 1), '***') AS nome_mascarado"),
        pseudonymize(digits_only("cpf"), secret_key).alias("cpf_token"),
        pseudonymize(normalize_email("email"), secret_key).alias("email_token"),
        year("dt_nascimento").alias("ano_nascimento"),
        "dt_inicio",
        "dt_fim",
        "ativo",
    )
    return (
        Warehouse.for_output(spark, target).table(MASKED_CUSTOMERS).replace(masked_df)
    )
