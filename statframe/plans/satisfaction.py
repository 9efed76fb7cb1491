"""Satisfaction models of the airline survey: OLS with inference, selection, tree, kernel SVR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import regression, regression_tree
from statframe.operators.evaluate import rmse
from statframe.operators.regression_tree import RegressionTree
from statframe.operators.split import exact_split
from statframe.plans.survey import SURVEY, carrier_scorecard, encode_survey
from statframe.session import publish, stored, work_path
from statframe.sources.tables import read_table

PREDICTORS = [
    "age", "price_sensitivity", "year_of_first_flight", "no_of_flights_pa",
    "shopping_amount_at_airport", "departure_delay_minutes", "arrival_delay_minutes",
    "flight_time_minutes", "flight_distance", "gender_f", "status_code", "travel_code",
    "class_code", "cancelled",
]
TARGET = "satisfaction"
SEED = 1234

PENALTY = 0.01
"""A branch of the tree must lower the squared error by this share of the root's per leaf."""


def model_table(survey: DataFrame) -> DataFrame:
    """Encoded survey with every missing predictor or satisfaction set to 0."""
    encoded = encode_survey(survey)
    return encoded.select(
        "row_id", "airline_name",
        F.coalesce(F.col(TARGET), F.lit(0.0)).alias(TARGET),
        *[F.coalesce(F.col(p).cast("double"), F.lit(0.0)).alias(p) for p in PREDICTORS],
    )


def _rows(spark: SparkSession, folder: str, carrier: str | None) -> DataFrame:
    # encoded first: a level has the same code whichever carrier is picked
    rows = model_table(read_table(spark, folder, SURVEY))
    return rows if carrier is None else rows.where(F.col("airline_name") == F.lit(carrier))


def _terms():
    return [(p, F.col(p)) for p in PREDICTORS]


def satisfaction_linear_fit(spark: SparkSession, folder: str, carrier: str | None = None) -> DataFrame:
    """OLS of satisfaction on the fourteen encoded predictors with t tests."""
    coef, _ = regression.ols(_rows(spark, folder, carrier), TARGET, _terms(), intercept_name="(Intercept)")
    return coef.select("term", "estimate", "std_error", "t_value", "p_value")


def satisfaction_fit_per_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen-predictor OLS fitted separately for every carrier in one job."""
    rows = _rows(spark, folder, None).where(F.col("airline_name").isNotNull())
    coef, summ = regression.ols(rows, TARGET, _terms(), by=["airline_name"], intercept_name="(Intercept)")
    return coef.join(summ.select("airline_name", "n", "r2"), "airline_name").select(
        "airline_name", "term", "n", "estimate", "std_error", "r2"
    )


def satisfaction_backward_selection(spark: SparkSession, folder: str, carrier: str | None = None) -> DataFrame:
    """Backward elimination on n·ln(RSS/n) + 2p, one row per step.

    One aggregate computes the moment matrix; every candidate model is solved from it.
    """
    rows = _rows(spark, folder, carrier)
    n, mean, cov = regression.collect_moments(rows, [F.col(p) for p in PREDICTORS], F.col(TARGET))
    trace = regression.backward_selection(n, mean, cov, PREDICTORS) if n > 0 else []
    return spark.createDataFrame(trace, "step int, dropped string, n_terms int, score double")


def default_carrier(spark: SparkSession, folder: str) -> str | None:
    """Of the three carriers with most responses, the one completing the fewest flights."""
    card = carrier_scorecard(spark, folder)
    pick = card.where(F.col("rank_share") <= 3).orderBy("completion_rate", "airline_name").first()
    return pick["airline_name"] if pick else None


def split_rows(rows: DataFrame, seed: int = SEED) -> DataFrame:
    return exact_split(rows, "row_id", seed).drop("u")


def fit_tree(train: DataFrame, min_rows: int = 7, penalty: float = PENALTY) -> RegressionTree:
    """Tree with leaves of at least ``min_rows`` rows, pruned as far as ``penalty`` allows."""
    steps = regression_tree.grow(train, PREDICTORS, TARGET, min_rows).pruned()
    return [tree for rise, tree in steps if rise <= penalty][-1]


def _with_error(pred: DataFrame) -> DataFrame:
    return pred.select("row_id", TARGET, "prediction", F.abs(F.col(TARGET) - F.col("prediction")).alias("abs_error"))


def _stored_split(spark, folder, carrier, seed) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, written once because every level of a tree reads them."""
    split = stored(split_rows(_rows(spark, folder, carrier), seed), "satisfaction-rows")
    return split.where("side = 'train'"), split.where("side = 'test'")


def satisfaction_tree(spark: SparkSession, folder: str, carrier: str | None = None, seed: int = SEED) -> DataFrame:
    """Regression tree (leaves of ≥ 7 rows) fitted on the training two thirds; test predictions."""
    train, test = _stored_split(spark, folder, carrier, seed)
    return _with_error(test.withColumn("prediction", fit_tree(train).prediction()))


def satisfaction_tree_importance(spark: SparkSession, folder: str, carrier: str | None = None, seed: int = SEED) -> DataFrame:
    """Which survey answers drive the satisfaction tree: squared error removed by each predictor's cuts."""
    train, _ = _stored_split(spark, folder, carrier, seed)
    found = fit_tree(train).importance()
    total = sum(gain for _, _, gain in found)
    rows = [(p, n, gain, gain / total if total else 0.0, 1 + sum(g > gain for _, _, g in found)) for p, n, gain in found]
    return spark.createDataFrame(rows, "predictor string, n_splits bigint, gain double, importance double, rank int")


def satisfaction_tree_pruning(
    spark: SparkSession, folder: str, carrier: str | None = None, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Training and test error of the satisfaction tree at every size that pruning leads to.

    Both are shares of the root's error. Test rows are summed up once per leaf of the full tree;
    that gives the error of every subtree. Writes the chosen subtree's test predictions
    below ``out_dir``.
    """
    out = out_dir or work_path(spark, "satisfaction_tree_pruning")
    train, test = _stored_split(spark, folder, carrier, seed)
    full = regression_tree.grow(train, PREDICTORS, TARGET)
    steps = full.pruned()
    y = F.col(TARGET) - F.lit(full.centre)
    sums = test.groupBy(full.leaf().alias("leaf")).agg(F.count("*").alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q")).collect()
    rows = []
    for step, (penalty, tree) in enumerate(steps):
        means = full.means_in(tree)
        test_error = sum(r.q - 2 * means[r.leaf] * r.s + r.n * means[r.leaf] ** 2 for r in sums)
        rows.append((step, len(tree.leaves()), penalty, 1 - sum(n.gain for n in tree.nodes) / full.error if full.error else None, test_error))
    root = rows[-1][-1]
    chosen = max(r[0] for r in rows if r[2] <= PENALTY)
    publish(_with_error(test.withColumn("prediction", steps[chosen][1].prediction())), f"{out}/predictions")
    rows = [(*r[:4], r[4] / root if root else None, r[0] == chosen) for r in rows]
    return spark.createDataFrame(rows, "step int, n_leaves bigint, penalty double, train_error double, test_error double, chosen boolean")


def satisfaction_kernel_regression(spark: SparkSession, folder: str, carrier: str | None = None,
                                   seed: int = SEED) -> DataFrame:
    """RBF ε-SVR (ε = 0.1, C = 1) on standardised predictors; test predictions."""
    from statframe.operators.kernel_regression import KernelSVR

    split = split_rows(_rows(spark, folder, carrier), seed)
    model = KernelSVR(PREDICTORS, TARGET, c=1.0, epsilon=0.1).fit(split.where("side = 'train'"))
    return _with_error(split.where("side = 'test'").withColumn("prediction", model.prediction()))


def satisfaction_model_comparison(spark: SparkSession, folder: str, carrier: str | None = None,
                                  seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Tree, kernel regressor and linear model for one carrier, compared by test RMSE.

    Writes the encoded feature table and the test predictions with absolute errors
    below ``out_dir``. Without ``carrier`` the default carrier is the one with the lowest
    completion rate among the three busiest.
    """
    from statframe.operators.kernel_regression import KernelSVR

    out = out_dir or work_path(spark, "satisfaction_model_comparison")
    carrier = carrier if carrier is not None else default_carrier(spark, folder)
    rows = _rows(spark, folder, carrier)
    split = spark.read.parquet(publish(split_rows(rows, seed), f"{out}/features"))
    train, test = split.where("side = 'train'"), split.where("side = 'test'")

    tree = fit_tree(train)
    kernel = KernelSVR(PREDICTORS, TARGET, c=1.0, epsilon=0.1).fit(train)
    coef, _ = regression.ols(train, TARGET, _terms(), intercept_name="(Intercept)")
    est = {r["term"]: r["estimate"] for r in coef.collect()}
    linear = regression.linear_prediction(
        est["(Intercept)"], {p: (est.get(p) or 0.0) for p in PREDICTORS}
    )
    preds = (
        test.select("row_id", TARGET, F.lit("tree").alias("model"), tree.prediction().alias("prediction"))
        .unionByName(test.select("row_id", TARGET, F.lit("kernel").alias("model"), kernel.prediction().alias("prediction")))
        .unionByName(test.select("row_id", TARGET, F.lit("linear").alias("model"), linear.alias("prediction")))
        .withColumn("abs_error", F.abs(F.col(TARGET) - F.col("prediction")))
    )
    scored = rmse(spark.read.parquet(publish(preds, f"{out}/predictions")), ["model"], TARGET, "prediction")
    counts = split.groupBy().agg(
        F.count_if(F.col("side") == "train").alias("n_train"), F.count_if(F.col("side") == "test").alias("n_test")
    )
    return scored.crossJoin(counts).select("model", "n_train", "n_test", "rmse")
