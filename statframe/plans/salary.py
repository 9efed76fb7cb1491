"""Coach salary jobs: cleaning, group statistics, chart tables and two OLS pay models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.functions.money import clean_currency, format_currency
from statframe.operators import aggregate, regression, stats
from statframe.operators.bootstrap import ROUNDS, redrawn_lines
from statframe.operators.distributions import t_quantile
from statframe.operators.split import threshold_split
from statframe.schemas import COACH_PAY
from statframe.sources.tables import read_table

PAY = "coach_pay"
NUMERIC = ["total_pay", "stadium_size", "guru_rank", "oppo_rank", "win_pct", "stud_ath", "grad_succ_rate"]
MODELS = {
    "model1": ["stadium_size", "guru_rank", "oppo_rank", "win_pct", "stud_ath", "grad_succ_rate"],
    "model2": ["stadium_size", "guru_rank", "oppo_rank", "win_pct"],
}
SEED = 1234


def clean_salaries(raw: DataFrame) -> DataFrame:
    """Parse total pay, drop the unused money columns and rows without total pay."""
    return raw.select(
        "school", "conference", "coach",
        clean_currency("total_pay").alias("total_pay"),
        "stadium_size", "guru_rank", "oppo_rank", "win_pct", "stud_ath", "grad_succ_rate",
    ).where(F.col("total_pay").isNotNull())


def salaries(spark: SparkSession, folder: str) -> DataFrame:
    return clean_salaries(read_table(spark, folder, PAY))


CLEAN_SQL = r"""
WITH parsed AS (
  SELECT *, regexp_replace(total_pay, '\$|,| |--', '', 'g') AS _t FROM coach_pay),
salaries AS (
  SELECT school, conference, coach,
         CASE WHEN regexp_matches(_t, '^-?[0-9]+(\.[0-9]+)?$') THEN _t::DOUBLE END AS total_pay,
         stadium_size, guru_rank, oppo_rank, win_pct, stud_ath, grad_succ_rate
  FROM parsed)
"""

SALARY_INGEST_SQL = CLEAN_SQL + "SELECT * FROM salaries WHERE total_pay IS NOT NULL"


def salary_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read the pay export with its declared schema and write the clean salary table.

    ``<out>/dropped`` records how many rows had no parsable total pay; ``<out>/salaries``
    holds the clean rows (a new version on every run). Returns the clean table.
    """
    from statframe.session import publish, work_path

    out = out_dir or work_path(spark, "salary_ingest")
    raw = read_table(spark, folder, PAY)
    parsed = raw.withColumn("_pay", clean_currency("total_pay"))
    dropped = parsed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_pay").isNull()).alias("rows_dropped"),
    )
    publish(dropped, f"{out}/dropped")
    return spark.read.parquet(publish(clean_salaries(raw), f"{out}/salaries"))


def pay_csv_ingest(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read a folder of CSV pay exports and write them as one table.

    Records that don't fit the declared columns go to ``<out_dir>/rejected`` as they stand.
    """
    from statframe.session import publish
    from statframe.sources.tables import read_csv

    rows, rejected = read_csv(spark, path, COACH_PAY)
    publish(rejected, f"{out_dir}/rejected")
    return spark.read.parquet(publish(rows, f"{out_dir}/pay"))


def salary_threshold_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Train when the seeded hash of the school is ≥ 0.33, else test (about two thirds train)."""
    return threshold_split(salaries(spark, folder), "school", seed).select("school", "coach", "u", "side")


SALARY_THRESHOLD_SPLIT_SQL = CLEAN_SQL + """
SELECT school, coach, u, CASE WHEN u >= 0.33 THEN 'train' ELSE 'test' END AS side
FROM (SELECT school, coach,
        ('0x' || substr(md5('1234:' || school), 1, 8))::UBIGINT::DOUBLE / 4294967296.0 AS u
      FROM salaries WHERE total_pay IS NOT NULL)
"""

# Default recoding: make the independents sort first so they become the model baseline.
DEFAULT_RECODE = [("Summit", "1Summit"), ("Lakes 12", "2Lakes 12"), ("Indep.", "10Indep.")]


def conference_recode(spark: SparkSession, folder: str, mapping=None) -> DataFrame:
    """Rewrite conference names by literal substring pairs applied in order."""
    from statframe.operators.clean import recode_values

    raw = read_table(spark, folder, PAY)
    return raw.select("school", "conference", recode_values("conference", mapping or DEFAULT_RECODE).alias("conference2"))


CONFERENCE_RECODE_SQL = """
SELECT school, conference,
       replace(replace(replace(conference, 'Summit', '1Summit'), 'Lakes 12', '2Lakes 12'), 'Indep.', '10Indep.') AS conference2
FROM coach_pay
"""


def salary_column_max(spark: SparkSession, folder: str) -> DataFrame:
    """Independent maximum of every numeric salary column."""
    return aggregate.column_max(salaries(spark, folder), NUMERIC)


SALARY_COLUMN_MAX_SQL = CLEAN_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", max({c})::DOUBLE AS max FROM salaries WHERE total_pay IS NOT NULL"
    for c in NUMERIC
)


def conference_pay_per_coach(spark: SparkSession, folder: str) -> DataFrame:
    """Per conference: rows, total pay, distinct coaches, pay and seats per coach."""
    out = aggregate.per_entity_average(
        salaries(spark, folder), "conference", "coach", "total_pay", extra_sum="stadium_size"
    )
    return out.select(
        "conference", "rows", "total_pay",
        F.col("n_entities").alias("coaches"),
        F.col("total_pay_per_entity").alias("pay_per_coach"),
        F.col("stadium_size_per_entity").alias("seats_per_coach"),
    )


CONFERENCE_PAY_PER_COACH_SQL = CLEAN_SQL + """
SELECT conference, count(*)::BIGINT AS rows, sum(total_pay) AS total_pay,
       count(DISTINCT coach)::BIGINT AS coaches,
       CASE WHEN count(DISTINCT coach) > 0 THEN trunc(sum(total_pay) / count(DISTINCT coach))::BIGINT END AS pay_per_coach,
       CASE WHEN count(DISTINCT coach) > 0 THEN sum(stadium_size)::DOUBLE / count(DISTINCT coach) END AS seats_per_coach
FROM salaries WHERE total_pay IS NOT NULL GROUP BY conference
"""


def top_paid(clean: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_pay").desc(), F.col("school").asc(), F.col("coach").asc()]
    return aggregate.top_k(clean, order, k, "rank")


def top_paid_coaches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten highest-paid rows with their rank."""
    return top_paid(salaries(spark, folder), k).select("rank", "school", "coach", "conference", "total_pay")


TOP_PAID_COACHES_SQL = CLEAN_SQL + """
SELECT (row_number() OVER (ORDER BY total_pay DESC, school, coach))::INT AS rank, school, coach, conference, total_pay
FROM salaries WHERE total_pay IS NOT NULL ORDER BY total_pay DESC, school, coach LIMIT 10
"""


def top_pay_breakdown(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Rows and distinct pay amounts per conference within the top ten."""
    out = aggregate.top_k_breakdown(top_paid(salaries(spark, folder), k), "conference", "total_pay")
    return out.withColumnRenamed("distinct_total_pay", "distinct_pay")


TOP_PAY_BREAKDOWN_SQL = CLEAN_SQL + """
SELECT conference, count(*)::BIGINT AS rows, count(DISTINCT total_pay)::BIGINT AS distinct_pay FROM (
  SELECT * FROM salaries WHERE total_pay IS NOT NULL ORDER BY total_pay DESC, school, coach LIMIT 10)
GROUP BY conference
"""


def pay_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of pay per conference and overall ('*')."""
    return stats.box_stats(salaries(spark, folder), "total_pay", "conference")


def pay_box_stats_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Box-plot figures with sketched quartiles, for very large tables."""
    return stats.box_stats(salaries(spark, folder), "total_pay", "conference", approx=True, accuracy=accuracy)


PAY_BOX_STATS_SQL = CLEAN_SQL + """
, rows AS (SELECT conference AS grp, false AS is_total, total_pay AS v FROM salaries WHERE total_pay IS NOT NULL
           UNION ALL SELECT NULL, true, total_pay FROM salaries WHERE total_pay IS NOT NULL),
q AS (SELECT grp, is_total, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM rows GROUP BY grp, is_total)
SELECT CASE WHEN q.is_total THEN '*' ELSE q.grp END AS grp, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM rows r JOIN q ON r.grp IS NOT DISTINCT FROM q.grp AND r.is_total = q.is_total
GROUP BY q.grp, q.is_total, q.n, q.q1, q.median, q.q3
"""


def pay_density(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of pay per conference on a 100-point grid (violin data)."""
    return stats.group_density(salaries(spark, folder), "total_pay", "conference", points)


def pay_density_binned(spark: SparkSession, folder: str, points: int = 100, bins: int = 10) -> DataFrame:
    """The pay density from ``bins`` bins per bandwidth, for very large tables."""
    return stats.group_density(salaries(spark, folder), "total_pay", "conference", points, binned=bins)


PAY_DENSITY_SQL = CLEAN_SQL + """
, v AS (SELECT conference, total_pay AS v FROM salaries WHERE total_pay IS NOT NULL),
m AS (SELECT conference, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v
      GROUP BY conference HAVING count(*) >= 2 AND stddev_samp(v) > 0),
h AS (SELECT *, s * pow(n::DOUBLE, -0.2) AS h FROM m),
g AS (SELECT h.*, p.point, lo - 3 * h + p.point * (hi - lo + 6 * h) / 99.0 AS x
      FROM h, (SELECT range AS point FROM range(100)) p)
SELECT g.conference, g.point::INT AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN v ON g.conference IS NOT DISTINCT FROM v.conference
GROUP BY g.conference, g.point, g.x, g.n, g.h
"""


def pay_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric salary columns on pairwise complete rows."""
    return stats.correlation_matrix(salaries(spark, folder), NUMERIC)


def _corr_sql() -> str:
    parts = []
    for x in NUMERIC:
        for y in NUMERIC:
            parts.append(
                f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)::BIGINT AS n, "
                f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS r "
                "FROM salaries WHERE total_pay IS NOT NULL"
            )
    return CLEAN_SQL + " UNION ALL ".join(parts)


PAY_CORRELATION_MATRIX_SQL = _corr_sql()

R2_PREDICTORS = ["stadium_size", "oppo_rank", "guru_rank", "grad_succ_rate", "win_pct", "stud_ath"]


def pay_predictor_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Squared correlation of six predictors with total pay, ranked (null last)."""
    corr = stats.correlation_matrix(salaries(spark, folder), ["total_pay", *R2_PREDICTORS])
    r2 = corr.where((F.col("x") == "total_pay") & (F.col("y") != "total_pay")).select(
        F.col("y").alias("predictor"), "n", (F.col("r") * F.col("r")).alias("r2")
    )
    # Six rows: ranking them is trivial.
    return r2.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("r2"))).cast("int"))


PAY_PREDICTOR_R2_SQL = CLEAN_SQL + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{p}' AS predictor, count(*) FILTER (WHERE {p} IS NOT NULL)::BIGINT AS n, "
    f"CASE WHEN regr_sxx(total_pay, {p}) > 0 AND regr_syy(total_pay, {p}) > 0 "
    f"THEN pow(regr_sxy(total_pay, {p}) / sqrt(regr_sxx(total_pay, {p}) * regr_syy(total_pay, {p})), 2) END AS r2 "
    "FROM salaries WHERE total_pay IS NOT NULL"
    for p in R2_PREDICTORS
) + ") SELECT predictor, n, r2, (rank() OVER (ORDER BY r2 DESC NULLS LAST))::INT AS rank FROM c"


def pay_trend_line(spark: SparkSession, folder: str, x: str = "stadium_size", points: int = 50) -> DataFrame:
    """Least-squares line of pay on ``x`` with a 95% confidence band for the mean."""
    clean = salaries(spark, folder)
    xv, yv = F.col(x).cast("double"), F.col("total_pay")
    fit = clean.where(xv.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(yv, xv).alias("slope"),
        F.regr_intercept(yv, xv).alias("intercept"),
        F.regr_sxx(yv, xv).alias("sxx"),
        F.regr_syy(yv, xv).alias("syy"),
        F.regr_sxy(yv, xv).alias("sxy"),
        F.avg(xv).alias("mx"),
        F.min(xv).alias("lo"),
        F.max(xv).alias("hi"),
    ).first()
    n = fit["n"]
    tq = t_quantile(0.975, n - 2) if n > 2 else None
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if fit["slope"] is None or tq is None:
        return grid.select(
            "point", *[F.lit(None).cast("double").alias(c) for c in ["x", "fit", "lower", "upper", "slope", "intercept"]]
        )
    rss = max(fit["syy"] - fit["sxy"] ** 2 / fit["sxx"], 0.0)
    s = (rss / (n - 2)) ** 0.5
    step = (fit["hi"] - fit["lo"]) / (points - 1)
    gx = F.lit(fit["lo"]) + F.col("point") * F.lit(step)
    fitted = F.lit(fit["intercept"]) + F.lit(fit["slope"]) * F.col("x")
    band = F.lit(tq * s) * F.sqrt(F.lit(1.0 / n) + F.pow(F.col("x") - F.lit(fit["mx"]), 2) / F.lit(fit["sxx"]))
    return grid.withColumn("x", gx).select(
        "point", "x", fitted.alias("fit"), (fitted - band).alias("lower"), (fitted + band).alias("upper"),
        F.lit(fit["slope"]).alias("slope"), F.lit(fit["intercept"]).alias("intercept"),
    )


def pay_trend_bootstrap(spark: SparkSession, folder: str, x: str = "stadium_size", points: int = 50, rounds: int = ROUNDS) -> DataFrame:
    """The trend line of pay on ``x`` with a 95 % band that assumes nothing about the errors.

    The rows are redrawn ``rounds`` times, and the band holds the middle 95 % of the lines at each point.
    Pay varies more at large schools; the analytic band of ``pay_trend_line`` does not show that.
    """
    line = pay_trend_line(spark, folder, x, points).select("point", "x", "fit")
    lines = redrawn_lines(salaries(spark, folder), x, "total_pay", ["school", "coach", "total_pay", x], rounds)
    at = F.percentile(F.col("intercept") + F.col("slope") * F.col("x"), F.array(F.lit(0.025), F.lit(0.975)))
    # one row per round for one row per grid point, both set by parameters
    return line.join(F.broadcast(lines)).groupBy("point", "x", "fit").agg(at.alias("q")).select(
        "point", "x", "fit", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper")
    )


def pay_marginal_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Freedman–Diaconis histograms of total pay and stadium size (joint plot margins)."""
    return stats.freedman_diaconis_histogram(salaries(spark, folder), ["total_pay", "stadium_size"])


PAY_MARGINAL_HISTOGRAM_SQL = CLEAN_SQL + """
, long AS (SELECT 'total_pay' AS axis, total_pay AS v FROM salaries WHERE total_pay IS NOT NULL
           UNION ALL SELECT 'stadium_size', stadium_size::DOUBLE FROM salaries WHERE total_pay IS NOT NULL AND stadium_size IS NOT NULL),
spec AS (SELECT axis, count(*) AS n, min(v) AS lo, max(v) AS hi,
                2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) * pow(count(*)::DOUBLE, -1.0 / 3) AS width
         FROM long GROUP BY axis),
spec2 AS (SELECT *, CASE WHEN width > 0 THEN greatest(ceil((hi - lo) / width), 1) ELSE 1 END::INT AS bins FROM spec),
bins AS (SELECT s.*, b.range::INT AS bin FROM spec2 s, range(0, 100000) b WHERE b.range < s.bins),
counts AS (SELECT l.axis, CASE WHEN s.width > 0 THEN least(floor((l.v - s.lo) / s.width)::INT, s.bins - 1) ELSE 0 END AS bin,
                  count(*) AS c FROM long l JOIN spec2 s USING (axis) GROUP BY ALL)
SELECT b.axis, b.bin,
       CASE WHEN b.width > 0 THEN b.lo + b.bin * b.width ELSE b.lo END AS lower,
       CASE WHEN b.width > 0 THEN b.lo + (b.bin + 1) * b.width ELSE b.hi END AS upper,
       coalesce(c.c, 0)::BIGINT AS count
FROM bins b LEFT JOIN counts c ON b.axis = c.axis AND b.bin = c.bin
"""


def school_pay_lookup(spark: SparkSession, folder: str, school: str | None = None) -> DataFrame:
    """One school's pay as a number and as a dollar string.

    Fails unless exactly one distinct clean row matches. Without ``school`` the first
    school in text order whose rows are all identical is looked up.
    """
    clean = salaries(spark, folder)
    if school is None:
        single = clean.distinct().groupBy("school").count().where("count = 1")
        first = single.agg(F.min("school")).first()[0]
        if first is None:
            raise ValueError("no school has exactly one salary row")
        school = first
    matches = clean.where(F.col("school") == F.lit(school)).distinct()
    found = matches.count()
    if found != 1:
        raise ValueError(f"school {school!r} matches {found} distinct salary rows, expected 1")
    return matches.select("school", "total_pay", format_currency("total_pay").alias("pay_text"))


# --- regression ---------------------------------------------------------------------------

CONFERENCE_TERM = "conference[T.{}]"


def model_rows(clean: DataFrame, model: str) -> DataFrame:
    """Rows with every column of the model present."""
    return clean.na.drop(subset=["total_pay", "conference", *MODELS[model]])


def conference_levels(rows: DataFrame) -> list[str]:
    """Distinct conference levels in text order (the first is the baseline)."""
    return [r[0] for r in rows.select("conference").distinct().orderBy("conference").collect()]


def model_terms(model: str, levels: list[str]):
    terms = [(c, F.col(c).cast("double")) for c in MODELS[model]]
    terms += [
        (CONFERENCE_TERM.format(lvl), (F.col("conference") == F.lit(lvl)).cast("double"))
        for lvl in levels[1:]
    ]
    return terms


def fit_pay_model(clean: DataFrame, model: str):
    """Fit one pay model; returns ``(coefficients, summary, levels)``."""
    rows = model_rows(clean, model)
    levels = conference_levels(rows)
    coef, summ = regression.ols(rows, "total_pay", model_terms(model, levels))
    return coef.withColumn("model", F.lit(model)), summ.withColumn("model", F.lit(model)), levels


def salary_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model 1's design: intercept, six numeric predictors and conference indicators."""
    rows = model_rows(salaries(spark, folder), "model1")
    levels = conference_levels(rows)
    dummies = F.array(*[(F.col("conference") == F.lit(lvl)).cast("double") for lvl in levels[1:]])
    return rows.select(
        "school", "total_pay", F.lit(1.0).alias("intercept"),
        *[F.col(c).cast("double").alias(c) for c in MODELS["model1"]],
        dummies.alias("conference_dummies"),
    )


def salary_ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates, standard errors, t, p and 95% intervals of both pay models on all rows."""
    clean = salaries(spark, folder)
    parts = [fit_pay_model(clean, m)[0] for m in MODELS]
    out = parts[0].unionByName(parts[1])
    return out.select("model", "term", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high")


def salary_ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, R², adjusted R², F, AIC, BIC and residual spread of both pay models."""
    clean = salaries(spark, folder)
    parts = [fit_pay_model(clean, m)[1] for m in MODELS]
    return parts[0].unionByName(parts[1]).select("model", "n", "p", "r2", "adj_r2", "f", "aic", "bic", "resid_se")


def pay_outliers(spark: SparkSession, folder: str, level: float = 0.05) -> DataFrame:
    """Coaches paid far more or less than the first pay model, fitted to everyone else, expects.

    A row is an outlier if its p-value stays below ``level`` after multiplying by the number of rows judged.
    """
    rows = model_rows(salaries(spark, folder), "model1")
    terms = model_terms("model1", conference_levels(rows))
    needed = dict.fromkeys(["school", "coach", "conference", "total_pay", *MODELS["model1"]])
    found = regression.leave_one_out(rows.select(*needed), "total_pay", terms)
    return found.select(
        "school", "coach", "conference", "total_pay", "expected", "t_value", "p_value",
        F.coalesce(F.col("p_value") * F.col("n_fit") < level, F.lit(False)).alias("outlier"),
    )


def _coefficients(coef: DataFrame) -> dict[str, float | None]:
    return {r["term"]: r["estimate"] for r in coef.select("term", "estimate").collect()}


def pay_predictor(coefs: dict[str, float | None], model: str, levels: list[str]):
    """Column expression of a fitted pay model; unseen levels give null, aliased ones have no effect."""
    numeric = {c: coefs[c] for c in MODELS[model] if coefs.get(c) is not None}
    if len(numeric) < len(MODELS[model]):
        # An aliased numeric term contributes nothing, as in the fitted model.
        numeric = {c: (coefs.get(c) or 0.0) for c in MODELS[model]}
    effects = {levels[0]: 0.0} if levels else {}
    for lvl in levels[1:]:
        effects[lvl] = coefs.get(CONFERENCE_TERM.format(lvl)) or 0.0
    return regression.linear_prediction(coefs["Intercept"], numeric, {"conference": effects})


def train_test(clean: DataFrame, seed: int = SEED):
    split = threshold_split(clean, "school", seed)
    return split.where("side = 'train'").drop("u", "side"), split.where("side = 'test'").drop("u", "side")


def salary_ols_predict(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Pay predictions for test rows from both models fitted on the training rows."""
    train, test = train_test(salaries(spark, folder), seed)
    parts = []
    for model in MODELS:
        coef, _, levels = fit_pay_model(train, model)
        pred = pay_predictor(_coefficients(coef), model, levels)
        parts.append(test.select(F.lit(model).alias("model"), "school", "total_pay", pred.alias("prediction")))
    return parts[0].unionByName(parts[1])


def holdout_r2(predictions: DataFrame) -> DataFrame:
    """Squared correlation of actual and predicted pay per model, rounded half-even to 3."""
    scored = predictions.where(F.col("prediction").isNotNull())
    y, p = F.col("total_pay"), F.col("prediction")
    r = F.try_divide(F.regr_sxy(y, p), F.sqrt(F.regr_sxx(y, p) * F.regr_syy(y, p)))
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.when((F.regr_sxx(y, p) > 0) & (F.regr_syy(y, p) > 0), F.bround(r * r, 3)).alias("r2"),
    )


def salary_holdout_r2(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Hold-out squared correlation of each pay model."""
    return holdout_r2(salary_ols_predict(spark, folder, seed))


def conference_what_if(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Each coach's predicted pay had the school been in every conference.

    The prediction comes from model 1 fitted on the training rows; the conference
    effects from model 1 fitted on all rows (baseline 0).
    """
    clean = salaries(spark, folder)
    train, _ = train_test(clean, seed)
    coef_train, _, levels_train = fit_pay_model(train, "model1")
    coef_full, _, levels_full = fit_pay_model(clean, "model1")
    pred = pay_predictor(_coefficients(coef_train), "model1", levels_train)
    full = _coefficients(coef_full)
    effects = [(lvl, full.get(CONFERENCE_TERM.format(lvl)) or 0.0) for lvl in levels_full]
    # One row per conference level of the fitted model: a bounded, model-sized table.
    effect_df = spark.createDataFrame(effects, "level string, effect double")
    current = effect_df.select(F.col("level").alias("conference"), F.col("effect").alias("_own"))
    scored = clean.select("school", "conference", pred.alias("prediction")).where(F.col("prediction").isNotNull())
    scored = scored.join(F.broadcast(current), "conference", "left")
    return scored.crossJoin(F.broadcast(effect_df)).select(
        "school", "conference", "level", "prediction",
        (F.col("prediction") - F.col("_own") + F.col("effect")).alias("what_if"),
    )


def compare_models(coef: DataFrame) -> DataFrame:
    a = coef.where((F.col("model") == "model1") & F.col("estimate").isNotNull()).select("term", F.col("estimate").alias("est1"))
    b = coef.where((F.col("model") == "model2") & F.col("estimate").isNotNull()).select("term", F.col("estimate").alias("est2"))
    return a.join(b, "term").withColumn("gap", F.abs(F.col("est1") - F.col("est2")).cast("long"))


def compare_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of both pay models with the absolute gap between their estimates."""
    return compare_models(salary_ols_coefficients(spark, folder))


def largest_terms(coef: DataFrame) -> DataFrame:
    ranked = coef.where((F.col("term") != "Intercept") & F.col("estimate").isNotNull()).withColumn(
        "_r", F.row_number().over(Window.partitionBy("model").orderBy(F.desc("estimate"), "term"))
    )
    return ranked.where("_r = 1").select("model", "term", "estimate")


def largest_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per pay model, the non-intercept term with the largest signed estimate."""
    return largest_terms(salary_ols_coefficients(spark, folder))


def salary_model_report(spark: SparkSession, folder: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """The whole salary modelling run, written as tables, summarised in one result.

    Writes coefficients, fit summaries, hold-out predictions and scores, the
    coefficient comparison, what-if estimates and largest effects below ``out_dir``.
    Returns one row per model: hold-out r², adjusted R² on all rows and the term with the
    largest effect.
    """
    from statframe.session import publish, work_path

    out = out_dir or work_path(spark, "salary_model_report")
    coef = spark.read.parquet(publish(salary_ols_coefficients(spark, folder), f"{out}/coefficients"))
    summary = spark.read.parquet(publish(salary_ols_summary(spark, folder), f"{out}/summary"))
    preds = spark.read.parquet(publish(salary_ols_predict(spark, folder, seed), f"{out}/predictions"))
    holdout = spark.read.parquet(publish(holdout_r2(preds), f"{out}/holdout"))
    publish(compare_models(coef), f"{out}/comparison")
    publish(conference_what_if(spark, folder, seed), f"{out}/what_if")
    largest = spark.read.parquet(publish(largest_terms(coef), f"{out}/largest_effect"))
    s = summary.select("model", "adj_r2")
    h = holdout.select("model", F.col("r2").alias("holdout_r2"))
    le = largest.select(
        "model", F.col("term").alias("largest_term"), F.col("estimate").alias("largest_estimate")
    )
    return s.join(h, "model", "left").join(le, "model", "left")
