"""Evaluation metrics for predicted probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.series import unpivot_metrics
from feedlens.operators.significance import CONTROL, TREATMENT, mann_whitney_test


def compute_roc_auc(df: DataFrame, label_col: str, **scores: str) -> DataFrame:
    """Return one row with the ROC AUC of each ``name=expression`` score. Ties count as half."""
    role = F.when(F.col(label_col), TREATMENT).otherwise(CONTROL).alias("role")
    wide_df = df.select(
        role, *(F.expr(score).alias(name) for name, score in scores.items())
    )
    tests = mann_whitney_test(
        unpivot_metrics(wide_df, ["role"], list(scores)), ["metric"], "value"
    )
    auc = F.expr("max(try_divide(u, double(n_control) * n_treatment))")
    return tests.groupBy().pivot("metric", list(scores)).agg(auc)


def compute_calibration(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the positive rate, mean score, log loss and baseline log loss.

    The baseline predicts the observed positive rate for every example.
    """
    summary = df.selectExpr(
        "count(*) AS examples",
        f"avg(int({label_col})) AS share",
        f"avg({score_col}) AS mean_score",
        f"-avg(ln(if({label_col}, {score_col}, 1 - {score_col}))) AS log_loss",
    )
    return summary.selectExpr(
        "*", "-share * ln(share) - (1 - share) * ln(1 - share) AS baseline_log_loss"
    )
