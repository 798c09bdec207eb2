"""Customer churn and spending predictions for the next three months.

Both models train on historical snapshots, with features computed as of an earlier date and labels taken from the
following three months. All training data precedes the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.clock import HOLDOUT_QUARTER_START
from tillhouse.model import DIM_CUSTOMER
from tillhouse.plans import star
from tillhouse.plans.models import evaluation
from tillhouse.session import run_concurrently
from tillhouse.sources.files import ManagedFolder
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

CHURN_SCORES = "propensao_abandono"
VALUE_FORECASTS = "previsao_valor"
HORIZON_DAYS = 92
TRAINING_ORIGINS = (-HORIZON_DAYS, -365)
"""Training snapshot dates, as day offsets from the cutoff. The last one falls in the same season as the cutoff."""

FEATURES = (
    "log1p(recency)",
    "recency / 365",
    "log1p(tenure)",
    "log1p(visits)",
    "log1p(visits_30)",
    "log1p(visits_92)",
    "log1p(visits_365)",
    "log1p(recency * visits / (tenure - recency + 30))",
    "log1p(spent / visits)",
    "log1p(spent / visits) * exp(-recency / 92)",
    "log1p(spent_lately)",
)


def build_customer_histories(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Aggregate prior purchases and subsequent revenue (``receita_real``) per customer and forecast ``origin``.

    Origin 0 is the cutoff.
    """
    daily_spending = star.aggregate_customer_spending(warehouse, "dt_venda")
    return (
        daily_spending.selectExpr(
            "*", f"explode(array{(0, *TRAINING_ORIGINS)}) AS origin"
        )
        .selectExpr("*", f"datediff(DATE '{cutoff}', dt_venda) + origin AS ago")
        .filter(f"ago > -{HORIZON_DAYS}")
        .groupBy(DIM_CUSTOMER.key, "origin")
        .agg(
            expr("min(ago) FILTER (WHERE ago > 0) AS recency"),
            expr("max(ago) AS tenure"),
            expr("count_if(ago > 0) AS visits"),
            *(
                expr(f"count_if(ago > 0 AND ago <= {n}) AS visits_{n}")
                for n in (30, 92, 365)
            ),
            expr("sum(if(ago > 0, double(valor), 0)) AS spent"),
            expr(
                f"sum(if(ago > 0 AND ago <= {HORIZON_DAYS}, double(valor), 0)) AS spent_lately"
            ),
            expr("coalesce(sum(valor) FILTER (WHERE ago <= 0), 0) AS receita_real"),
        )
        .filter("visits > 0")
    )


def _get_features_at_cutoff(histories: DataFrame) -> DataFrame:
    return histories.filter("origin = 0").withColumn(
        "features", evaluation.feature_vector(FEATURES)
    )


def _save_model_scores(
    output: Warehouse,
    table_name: str,
    model: LogisticRegressionModel | LinearRegressionModel,
    scores: DataFrame,
) -> DataFrame:
    """Save the model and its scores, recording the model path in the table metadata."""
    model_path = ManagedFolder(
        output.spark, f"{output.location}/{table_name}", "model"
    ).path
    model.save(model_path)
    return output.table(table_name).replace(scores, model=model_path)


def _compute_roc_auc(customers: DataFrame, score_col: str) -> float:
    predictions = customers.selectExpr(
        f"double({score_col}) AS rawPrediction", "double(abandonou) AS label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)


def churn_propensity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_QUARTER_START,
    saved_model: str | None = None,
) -> DataFrame:
    """Return each customer's probability of making no purchase in the 92 days from ``cutoff``, with the actual outcome.

    The model is saved; pass its path as ``saved_model`` to score without retraining. Its ROC AUC is reported
    against a baseline that ranks customers by days since their last purchase.
    """
    output = Warehouse.for_output(spark, target)
    histories = materialize(build_customer_histories(Warehouse(spark, source), cutoff))
    histories = histories.withColumn("abandonou", expr("receita_real = 0"))
    if saved_model:
        model = LogisticRegressionModel.load(saved_model)
    else:
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
        )
        model = estimator.fit(
            evaluation.examples(histories.filter("origin < 0"), FEATURES, "abandonou")
        )
    scored = model.transform(_get_features_at_cutoff(histories)).withColumn(
        "probabilidade", vector_to_array("probability")[1]
    )
    saved_scores, model_auc, recency_auc, churn_rates = run_concurrently(
        spark,
        lambda: _save_model_scores(
            output,
            CHURN_SCORES,
            model,
            scored.select(DIM_CUSTOMER.key, "probabilidade", "abandonou"),
        ),
        lambda: _compute_roc_auc(scored, "probabilidade"),
        lambda: _compute_roc_auc(scored, "recency"),
        scored.selectExpr(
            "avg(probabilidade) AS abandono_previsto",
            "avg(double(abandonou)) AS abandono_real",
        ).first,
    )
    evaluation.report_model_metrics(
        output,
        CHURN_SCORES,
        {"auc_modelo": model_auc, "auc_recencia": recency_auc, **churn_rates.asDict()},
    )
    return saved_scores


def customer_value_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = HOLDOUT_QUARTER_START,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict each customer's typical spending in the 92 days from ``cutoff`` and return it with the actual spending.

    The model is saved; pass its path as ``saved_model`` to score without retraining. Its squared log error is
    reported against two baselines: the best constant prediction and the spending of the previous 92 days.
    """
    output = Warehouse.for_output(spark, target)
    histories = materialize(build_customer_histories(Warehouse(spark, source), cutoff))
    if saved_model:
        model = LinearRegressionModel.load(saved_model)
    else:
        model = evaluation.fit_log_amount(
            histories.filter("origin < 0"), FEATURES, "log1p(receita_real)"
        )
    scored = model.transform(_get_features_at_cutoff(histories)).withColumn(
        "receita_prevista", evaluation.predicted_amount()
    )
    forecasts = {
        "erro_modelo": "receita_prevista",
        "erro_ultimo_trimestre": "spent_lately",
    }
    saved_scores, errors, constant_error = run_concurrently(
        spark,
        lambda: _save_model_scores(
            output,
            VALUE_FORECASTS,
            model,
            scored.select(DIM_CUSTOMER.key, "receita_prevista", "receita_real"),
        ),
        lambda: evaluation.compute_squared_log_errors(
            scored, "receita_real", forecasts
        ),
        scored.selectExpr(
            "var_pop(log1p(receita_real)) * count(*) AS erro_constante"
        ).first,
    )
    evaluation.report_model_metrics(
        output, VALUE_FORECASTS, {**errors, **constant_error.asDict()}
    )
    return saved_scores
