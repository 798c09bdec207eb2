"""Customer segmentation by purchasing behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from tillhouse.clock import SCORING_DATE
from tillhouse.plans.customers.profiles import RFM_MEASURES, compute_rfm_measures
from tillhouse.plans.models.evaluation import feature_vector
from tillhouse.session import run_concurrently
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

SCALING = "grupos_clientes_escala"
SCALING_COLUMNS = {"medida": "string", "media": "double", "desvio_padrao": "double"}
CENTROIDS = "grupos_clientes_centros"
CENTROID_COLUMNS = {
    "grupo": "int",
    "clientes": "bigint",
    **dict.fromkeys(RFM_MEASURES, "double"),
}


def _fit_clusters(features: DataFrame, groups: int) -> tuple[DataFrame, list[tuple]]:
    """Fit k-means and return the rows labelled with ``grupo``, plus each cluster's label, size and centroid.

    Clusters are numbered in ascending order of monetary value.
    """
    model = KMeans(k=groups, seed=0, maxIter=100, tol=0.005).fit(features)
    centroids = model.clusterCenters()
    sizes = model.summary.clusterSizes
    clusters_by_value = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    centroid_rows = [
        (rank + 1, sizes[cluster], *centroids[cluster].tolist())
        for rank, cluster in enumerate(clusters_by_value)
    ]
    cluster_label = array_position(lit(clusters_by_value), col("prediction")).cast(
        "int"
    )
    return model.transform(features).withColumn("grupo", cluster_label), centroid_rows


def customer_clusters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = SCORING_DATE,
    groups: int = 5,
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised recency, frequency and monetary value (RFM).

    Clusters are numbered in ascending order of monetary value. The scaling parameters and centroids are saved so
    that new customers can be assigned to a cluster without refitting.
    """
    customers = materialize(compute_rfm_measures(Warehouse(spark, source), as_of))
    log_exprs = [f"log1p({measure})" for measure in RFM_MEASURES]
    customer_count, *feature_stats = customers.selectExpr(
        "count(*)", *(f"array(avg({x}), stddev_pop({x}))" for x in log_exprs)
    ).first()
    if any(stddev for _, stddev in feature_stats):
        scaled_exprs = [
            f"({x} - {mean!r}D) / {stddev!r}D" if stddev else "0"
            for x, (mean, stddev) in zip(log_exprs, feature_stats)
        ]
        clustered, centroid_rows = _fit_clusters(
            customers.withColumn("features", feature_vector(scaled_exprs)), groups
        )
    else:
        clustered, centroid_rows = customers.withColumn("grupo", lit(1)), [
            (1, customer_count, 0, 0, 0)
        ]

    scaling_rows = [
        (measure, *stats) for measure, stats in zip(RFM_MEASURES, feature_stats)
    ]
    output = Warehouse.for_output(spark, target)
    run_concurrently(
        spark,
        lambda: output.table(SCALING).replace(
            create_literal_df(spark, SCALING_COLUMNS, scaling_rows)
        ),
        lambda: output.table(CENTROIDS).replace(
            create_literal_df(spark, CENTROID_COLUMNS, centroid_rows)
        ),
    )
    return clustered.select(*customers.columns, "grupo")
