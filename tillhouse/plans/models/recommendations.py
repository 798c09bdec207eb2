"""Product recommendations for each customer.

Products are clustered by label propagation over the bipartite customer-product graph. A candidate's score is its
share of its cluster times the cluster's share of the customer's purchases, plus a global popularity term. The
algorithm uses every purchase, never builds product pairs, and finds the exact top N (ten by default) without scoring
every product for every customer.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, row_number

from tillhouse.clock import HOLDOUT_QUARTER_START
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.operators.joins import BROADCAST_ROWS, TILE_ROWS, Lookup, join_lookups
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.plans import star
from tillhouse.plans.models.customer_outlook import HORIZON_DAYS
from tillhouse.plans.models.evaluation import report_model_metrics
from tillhouse.session import run_concurrently, get_shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

RECOMMENDATIONS = "recomendacoes"
CUSTOMER_PRODUCT_KEYS = [DIM_CUSTOMER.key, DIM_PRODUCT.key]

LABEL_PROPAGATION_ITERATIONS = 4

POPULARITY_WEIGHT = 3
"""Weight of a product's global share relative to its cluster share, for a customer who buys from a single cluster."""


def _join_narrow_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join lookups using a row-count broadcast threshold.

    These tables have only a few integer columns, so file size is a poor estimate of their size in memory.
    """
    return join_lookups(df, *lookups, broadcast_rows=BROADCAST_ROWS)


def build_customer_product_interactions(
    warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Return the ``first`` purchase date and pre-cutoff purchase count (``times``) per customer and product."""
    purchases = _join_narrow_lookups(
        star.read_purchases(warehouse).select(
            DIM_CUSTOMER.sk, DIM_PRODUCT.sk, "dt_venda"
        ),
        star.attributes(warehouse, DIM_CUSTOMER, DIM_CUSTOMER.key),
        star.attributes(warehouse, DIM_PRODUCT, DIM_PRODUCT.key),
    )
    grouped = purchases.dropna(subset=CUSTOMER_PRODUCT_KEYS).groupBy(
        *CUSTOMER_PRODUCT_KEYS
    )
    return grouped.agg(
        expr("min(dt_venda) AS first"),
        expr(f"count_if(dt_venda < DATE '{cutoff}') AS times"),
    )


def _propagate_labels(
    edges: DataFrame, src_key: str, labels: DataFrame | None, dst_key: str
) -> DataFrame:
    """Assign each destination node the label (``taste``) with the highest total edge weight among its neighbours.

    If ``labels`` is None, each source node uses its own key as its label.
    """
    labelled = (
        edges.withColumn("taste", col(src_key))
        if labels is None
        else _join_narrow_lookups(edges, (labels, [src_key]))
    )
    label_weights = labelled.groupBy(dst_key, "taste").agg(
        F.sum(f"weight_of_{src_key}").alias("weight")
    )
    return materialize(
        label_weights.groupBy(dst_key).agg(
            expr("max_by(taste, struct(weight, xxhash64(taste))) AS taste")
        )
    )


def cluster_products(purchased: DataFrame, buyer_counts: DataFrame) -> DataFrame:
    """Assign each product to a cluster (``taste``) by label propagation, starting with one label per customer.

    Edge weights are normalised by node degree (products per customer or buyers per product) so that the walk-in
    customer and the best sellers do not collapse all products into one cluster. Weights are integers so that their
    sums do not depend on row order.
    """
    product_counts = materialize(
        purchased.groupBy(DIM_CUSTOMER.key).agg(F.count("*").alias("products"))
    )
    edges = materialize(
        _join_narrow_lookups(
            purchased,
            (product_counts, [DIM_CUSTOMER.key]),
            (buyer_counts, [DIM_PRODUCT.key]),
        ).selectExpr(
            *CUSTOMER_PRODUCT_KEYS,
            f"bigint(1e6 * times / sqrt(products)) AS weight_of_{DIM_CUSTOMER.key}",
            f"bigint(1e6 * times / sqrt(buyers)) AS weight_of_{DIM_PRODUCT.key}",
        )
    )
    product_labels = _propagate_labels(edges, DIM_CUSTOMER.key, None, DIM_PRODUCT.key)
    for _ in range(LABEL_PROPAGATION_ITERATIONS - 1):
        customer_labels = _propagate_labels(
            edges, DIM_PRODUCT.key, product_labels, DIM_CUSTOMER.key
        )
        product_labels = _propagate_labels(
            edges, DIM_CUSTOMER.key, customer_labels, DIM_PRODUCT.key
        )
    return product_labels


def get_top_cluster_candidates(
    purchased: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return at least the top ``count`` unpurchased products by ``buyers`` in each cluster a customer buys from.

    If a customer has bought ``n`` products in a cluster (``taste``), only its top ``n + count`` ranks are searched.
    ``affinity`` is the product's share of the cluster's buyers times the cluster's share of the customer's purchases.
    """
    ranked = add_row_numbers(
        products, ["taste", desc("buyers"), DIM_PRODUCT.key], "place"
    ).rows
    cluster_stats = materialize(
        ranked.groupBy("taste").agg(
            *map(
                expr, ("min(place) AS top", "max(place) AS end", "sum(buyers) AS total")
            )
        )
    )
    purchased_ranks = _join_narrow_lookups(
        purchased, (ranked.select(DIM_PRODUCT.key, "taste", "place"), [DIM_PRODUCT.key])
    )
    # The walk-in customer has bought most of the catalogue, so spread the ranks across tasks in tiles to avoid skew.
    tile_keys = [DIM_CUSTOMER.key, "taste", "stretch"]
    purchased_by_tile = materialize(
        purchased_ranks.withColumn("stretch", expr(f"place div {TILE_ROWS}"))
        .groupBy(*tile_keys)
        .agg(collect_list("place").alias("taken"), F.sum("times").alias("times"))
    )
    purchased_by_cluster = materialize(
        purchased_by_tile.groupBy(DIM_CUSTOMER.key, "taste").agg(
            expr("sum(size(taken)) AS held"), expr("sum(times) AS times")
        )
    )
    customer_totals = materialize(
        purchased_by_cluster.groupBy(DIM_CUSTOMER.key).agg(
            F.sum("times").alias("bought")
        )
    )
    tile_start = f"stretch * {TILE_ROWS}"
    tile_ranks = f"sequence(greatest(top, {tile_start}), least(end, {tile_start} + {TILE_ROWS - 1}))"
    unpurchased_ranks = (
        f"slice(array_except({tile_ranks}, coalesce(taken, array())), 1, {count})"
    )
    candidate_ranks = (
        _join_narrow_lookups(
            purchased_by_cluster,
            (cluster_stats, ["taste"]),
            (customer_totals, [DIM_CUSTOMER.key]),
        )
        .withColumn("end", expr(f"least(top + held + {count - 1}, end)"))
        .selectExpr(
            DIM_CUSTOMER.key, "taste", "times / bought / total AS pull", "top", "end"
        )
        .selectExpr(
            "*",
            f"explode(sequence(top div {TILE_ROWS}, end div {TILE_ROWS})) AS stretch",
        )
        .repartition(get_shuffle_partitions(purchased.sparkSession), *tile_keys)
        .join(purchased_by_tile.drop("times").hint("merge"), tile_keys, "left")
        .selectExpr(DIM_CUSTOMER.key, "pull", f"explode({unpurchased_ranks}) AS place")
    )
    # Most candidates rank near the top of their cluster, so profiling those ranks is enough to detect hot join keys.
    cluster_bounds = _join_narrow_lookups(
        purchased_by_tile.select("taste"), (cluster_stats, ["taste"])
    )
    skew_profile = cluster_bounds.selectExpr(
        f"explode(sequence(top, top + {count})) AS place"
    )
    candidates = join_lookups(
        candidate_ranks,
        (ranked, ["place"]),
        profile=skew_profile,
        broadcast_rows=BROADCAST_ROWS,
    )
    return candidates.selectExpr(
        *CUSTOMER_PRODUCT_KEYS, "buyers", "pull * buyers AS affinity"
    )


def select_top_recommendations(
    candidates: DataFrame, score: str, count: int
) -> DataFrame:
    """Return each customer's top ``count`` candidates by score. Each task drops the rest before the shuffle."""
    window = Window.partitionBy(DIM_CUSTOMER.key).orderBy(
        desc("pontuacao"), DIM_PRODUCT.key
    )
    ranked = candidates.withColumn("pontuacao", expr(score)).withColumn(
        "posicao", row_number().over(window)
    )
    return ranked.filter(f"posicao <= {count}").select(
        DIM_CUSTOMER.key, "posicao", DIM_PRODUCT.key, "pontuacao"
    )


def product_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_QUARTER_START,
    count: int = 10,
) -> DataFrame:
    """Recommend products that each customer had not bought before ``cutoff``, training only on earlier purchases.

    The hit rate (share of customers who later bought a recommended product) is reported against a best-seller baseline.
    """
    output = Warehouse.for_output(spark, target)
    interactions = materialize(
        build_customer_product_interactions(Warehouse(spark, source), cutoff)
    )
    purchased = interactions.filter("times > 0")
    buyer_counts = materialize(
        purchased.groupBy(DIM_PRODUCT.key).agg(F.count("*").alias("buyers"))
    )
    product_clusters, baseline, interaction_count = run_concurrently(
        spark,
        lambda: cluster_products(purchased, buyer_counts),
        lambda: materialize(
            select_top_recommendations(
                get_top_cluster_candidates(
                    purchased, buyer_counts.selectExpr("*", "0 AS taste"), count
                ),
                "buyers",
                count,
            )
        ),
        purchased.count,
    )
    # The score increases with buyer count, both within a cluster and among products with no affinity. Only the top
    # products in the customer's clusters and the overall best sellers can therefore be recommended.
    cluster_candidates = get_top_cluster_candidates(
        purchased,
        buyer_counts.join(product_clusters.hint("merge"), DIM_PRODUCT.key),
        count,
    )
    popular_candidates = baseline.selectExpr(
        *CUSTOMER_PRODUCT_KEYS, "pontuacao AS buyers", "0D AS affinity"
    )
    score = f"affinity + {POPULARITY_WEIGHT} * buyers / {max(interaction_count, 1)}"
    # A product appears at most twice per customer, so the top 2 * count leaves enough after deduplication.
    candidates = (
        select_top_recommendations(
            cluster_candidates.union(popular_candidates), score, 2 * count
        )
        .groupBy(*CUSTOMER_PRODUCT_KEYS)
        .agg(F.max("pontuacao").alias("score"))
    )
    recommendations = output.table(RECOMMENDATIONS).replace(
        select_top_recommendations(candidates, "score", count)
    )

    holdout = interactions.filter(
        f"times = 0 AND first < DATE '{cutoff + timedelta(days=HORIZON_DAYS)}'"
    ).select(*CUSTOMER_PRODUCT_KEYS)
    ground_truth = materialize(
        _join_narrow_lookups(holdout, (buyer_counts, [DIM_PRODUCT.key]))
        .filter("buyers IS NOT NULL")
        .join(
            purchased.select(DIM_CUSTOMER.key).distinct().hint("merge"),
            DIM_CUSTOMER.key,
            "left_semi",
        )
    )
    # Force a sort-merge join: recommendation lists compress so well that Spark would otherwise broadcast them.
    evaluation_dfs = [
        ground_truth,
        *(
            ground_truth.join(df.hint("merge"), CUSTOMER_PRODUCT_KEYS)
            for df in (recommendations, baseline)
        ),
    ]
    evaluated_count, hits, baseline_hits = run_concurrently(
        spark, *(df.select(DIM_CUSTOMER.key).distinct().count for df in evaluation_dfs)
    )
    hit_rates = (
        {
            "acerto_modelo": hits / evaluated_count,
            "acerto_mais_vendidos": baseline_hits / evaluated_count,
        }
        if evaluated_count
        else {}
    )
    report_model_metrics(
        output, RECOMMENDATIONS, {"clientes_avaliados": evaluated_count, **hit_rates}
    )
    return recommendations
