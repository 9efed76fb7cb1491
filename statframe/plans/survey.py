"""Airline passenger survey jobs: scorecards, profiles, geography and table checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statframe.operators import aggregate
from statframe.operators.bootstrap import ROUNDS, redrawn_counts
from statframe.session import publish, stored, work_path
from statframe.sources.tables import read_table

SURVEY = "flight_survey"


def carrier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Which large carrier completes too few flights?

    Per carrier: responses, share of all responses, mean satisfaction, completed
    flights (``flight_cancelled = 'No'``) and completion rate, ranked by share and by
    completion rate.
    """
    survey = read_table(spark, folder, SURVEY)
    return aggregate.group_scorecard(
        survey,
        group="airline_name",
        score="satisfaction",
        success=F.col("flight_cancelled") == "No",
        score_name="mean_satisfaction",
        success_name="completed",
        rate_name="completion_rate",
        rate_rank_name="rank_completion",
    )


CARRIER_SCORECARD_SQL = """
WITH g AS (
  SELECT airline_name, count(*) AS n, avg(satisfaction) AS mean_satisfaction,
         count(*) FILTER (WHERE flight_cancelled = 'No') AS completed
  FROM flight_survey GROUP BY airline_name),
t AS (SELECT count(*) AS total FROM flight_survey)
SELECT airline_name, n::BIGINT AS n, n / total AS share, mean_satisfaction,
       completed::BIGINT AS completed, completed / n AS completion_rate,
       (rank() OVER (ORDER BY n / total DESC))::INT AS rank_share,
       (rank() OVER (ORDER BY completed / n DESC))::INT AS rank_completion
FROM g, t WHERE airline_name IS NOT NULL
"""


def carrier_scorecard_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The carrier scorecard of every month of flights, with the change in completion rate.

    Shares and ranks are taken within the month. ``completion_change`` compares with the
    carrier's latest earlier month that has rows.
    """
    in_month = Window.partitionBy("month")
    counts = read_table(spark, folder, SURVEY).groupBy("airline_name", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("satisfaction").alias("mean_satisfaction"),
        F.count_if(F.col("flight_cancelled") == "No").alias("completed"),
    )
    rated = (
        counts.withColumn("share", F.col("n") / F.sum("n").over(in_month))
        .where(F.col("airline_name").isNotNull())
        .withColumn("completion_rate", F.col("completed") / F.col("n"))
    )
    rank = lambda c: F.rank().over(in_month.orderBy(F.desc(c))).cast("int")
    before = F.lag("completion_rate").over(Window.partitionBy("airline_name").orderBy("month"))
    return rated.select(
        "airline_name", "month", "n", "share", "mean_satisfaction", "completed", "completion_rate",
        rank("share").alias("rank_share"), rank("completion_rate").alias("rank_completion"),
        (F.col("completion_rate") - before).alias("completion_change"),
    )


CARRIER_SCORECARD_BY_MONTH_SQL = """
WITH g AS (
  SELECT airline_name, date_trunc('month', flight_date)::DATE AS month, count(*) AS n, avg(satisfaction) AS mean_satisfaction,
         count(*) FILTER (WHERE flight_cancelled = 'No') AS completed
  FROM flight_survey GROUP BY ALL),
t AS (SELECT month, sum(n) AS total FROM g GROUP BY month)
SELECT airline_name, month, n::BIGINT AS n, n / total AS share, mean_satisfaction, completed::BIGINT AS completed,
       completed / n AS completion_rate,
       (rank() OVER (PARTITION BY month ORDER BY n / total DESC))::INT AS rank_share,
       (rank() OVER (PARTITION BY month ORDER BY completed / n DESC))::INT AS rank_completion,
       completed / n - lag(completed / n) OVER (PARTITION BY airline_name ORDER BY month) AS completion_change
FROM g JOIN t USING (month) WHERE airline_name IS NOT NULL
"""


# --- inspection -----------------------------------------------------------------------

def carrier_rank_certainty(spark: SparkSession, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """How sure is a carrier's completion rate, and that no other carrier completes fewer flights?

    Responses are redrawn ``rounds`` times, all rows of a response together. ``rate_low`` and
    ``rate_high`` hold the middle 95 % of a carrier's rates, and ``p_worst`` is the share of rounds in
    which it comes last or shares the last place.
    """
    done = F.coalesce(F.col("flight_cancelled") == "No", F.lit(False)).cast("long")
    rows = read_table(spark, folder, SURVEY).where("airline_name IS NOT NULL")
    rows = rows.select("row_id", "airline_name", F.lit(1).alias("n"), done.alias("completed"))
    rate = (F.col("completed") / F.col("n")).alias("rate")
    drawn = redrawn_counts(rows, "row_id", "airline_name", ["n", "completed"], rounds).select("round", "airline_name", rate)
    worst = F.col("rate") == F.min("rate").over(Window.partitionBy("round"))
    spread = drawn.withColumn("worst", worst.cast("int")).groupBy("airline_name").agg(
        F.percentile("rate", F.array(F.lit(0.025), F.lit(0.975))).alias("q"), F.avg("worst").alias("p_worst")
    )
    card = rows.groupBy("airline_name").agg(F.sum("n").alias("n"), F.sum("completed").alias("completed"))
    return card.join(spread, "airline_name", "left").select(
        "airline_name", "n", "completed", rate.alias("completion_rate"),
        F.col("q")[0].alias("rate_low"), F.col("q")[1].alias("rate_high"), "p_worst",
    )


def carrier_route_adjusted_completion(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Is a carrier poor, or are its routes? Its completed flights beside what others achieve there.

    ``expected`` is how many flights the carrier would have completed with all other carriers'
    share on each route it shares with them; ``n_alone`` are its flights on other routes. Writes the
    same figures per carrier and route below ``out_dir``.
    """
    out = out_dir or work_path(spark, "carrier_route_adjusted_completion")
    done = F.count_if(F.coalesce(F.col("flight_cancelled") == "No", F.lit(False)))
    route = ["origin_city", "destination_city"]
    flown = read_table(spark, folder, SURVEY).dropna(subset=["airline_name", *route]).groupBy("airline_name", *route).agg(
        F.count("*").alias("n"), done.alias("completed")
    )
    # after the aggregate, a route has one row per carrier
    there = Window.partitionBy(*route)
    others, others_done = F.sum("n").over(there) - F.col("n"), F.sum("completed").over(there) - F.col("completed")
    flown = stored(flown.select("*", others.alias("others"), others_done.alias("others_done")), "carrier-routes")
    shared = flown.where("others > 0").withColumn("expected", F.col("n") * F.col("others_done") / F.col("others"))
    publish(shared.select("airline_name", *route, "n", "completed", "expected"), f"{out}/routes")
    alone = flown.groupBy("airline_name").agg(F.sum(F.when(F.col("others") == 0, F.col("n")).otherwise(0)).alias("n_alone"))
    sums = shared.groupBy("airline_name").agg(*[F.sum(c).alias(c) for c in ("n", "completed", "expected")])
    card = alone.join(sums, "airline_name", "left").fillna(0, ["n", "completed", "expected"])
    return card.select(
        "airline_name", "n", "n_alone", "completed", "expected",
        F.try_divide("completed", "n").alias("completion_rate"), F.try_divide("expected", "n").alias("expected_rate"),
    )


CARRIER_ROUTE_ADJUSTED_COMPLETION_SQL = """
WITH f AS (SELECT airline_name, origin_city || '>' || destination_city AS route, count(*) AS n,
                  count(*) FILTER (flight_cancelled = 'No') AS done
           FROM flight_survey WHERE airline_name IS NOT NULL AND origin_city IS NOT NULL AND destination_city IS NOT NULL GROUP BY ALL),
p AS (SELECT a.airline_name, a.route, a.n, a.done, a.n * sum(b.done) / sum(b.n) AS expected
      FROM f a LEFT JOIN f b ON a.route = b.route AND a.airline_name <> b.airline_name GROUP BY a.airline_name, a.route, a.n, a.done),
s AS (SELECT airline_name, coalesce(sum(n) FILTER (expected IS NOT NULL), 0)::BIGINT AS n,
             coalesce(sum(n) FILTER (expected IS NULL), 0)::BIGINT AS n_alone,
             coalesce(sum(done) FILTER (expected IS NOT NULL), 0)::BIGINT AS completed, coalesce(sum(expected), 0)::DOUBLE AS expected
      FROM p GROUP BY airline_name)
SELECT *, completed / nullif(n, 0) AS completion_rate, expected / nullif(n, 0) AS expected_rate FROM s
"""


def carrier_scorecard_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's carrier scorecard as it was known at the end of each later month.

    ``added`` counts responses that were unknown at the month's end before, ``corrected`` those that
    replaced an earlier version. A version enters its scorecard when it arrives and leaves it when a newer
    one does; running sums of these changes give all scorecards, so no response is copied per month.
    """
    received = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    rows = read_table(spark, folder, SURVEY).select(
        "row_id", "received_at", "satisfaction", "airline_name", F.trunc("flight_date", "month").alias("month"),
        F.coalesce(F.col("flight_cancelled") == "No", F.lit(False)).cast("long").alias("completed"), F.last_day(received).alias("as_of"),
    )
    version = F.struct("received_at", "satisfaction", "airline_name", "month", "completed")
    # of the versions that came within one month only the newest is ever seen; ties go by the columns in order
    known = stored(rows.groupBy("row_id", "as_of").agg(F.max(version).alias("v")), "known-versions")
    own = Window.partitionBy("row_id").orderBy("as_of")
    known = known.select("as_of", "v.*", F.lead("as_of").over(own).alias("until"), (F.row_number().over(own) > 1).alias("again"))

    def change(at: str, sign: int) -> Column:
        new = F.lit(sign > 0)
        return F.struct(
            F.col(at).alias("as_of"), F.lit(sign).alias("n"), (sign * F.coalesce("satisfaction", F.lit(0.0))).alias("score"),
            (sign * F.col("satisfaction").isNotNull().cast("int")).alias("scored"), (sign * F.col("completed")).alias("completed"),
            (new & ~F.col("again")).cast("int").alias("added"), (new & F.col("again")).cast("int").alias("corrected"),
        )

    card, sums = ["airline_name", "month"], ["n", "score", "scored", "completed", "added", "corrected"]
    changes = known.where("airline_name IS NOT NULL").select(*card, F.inline(F.array(change("as_of", 1), change("until", -1))))
    changes = changes.where("as_of IS NOT NULL").groupBy(*card, "as_of").agg(*[F.sum(c).alias(c) for c in sums])
    # one row per calendar month
    dates = rows.select("as_of").distinct()
    frame = changes.select(*card).distinct().crossJoin(F.broadcast(dates))
    so_far = Window.partitionBy(*card).orderBy("as_of")
    full = frame.join(changes, [*card, "as_of"], "left").fillna(0, sums)
    full = full.select(*card, "as_of", *[F.sum(c).over(so_far).alias(c) for c in sums[:4]], "added", "corrected")
    return full.where("n > 0").select(
        *card, "as_of", "n", F.try_divide("score", "scored").alias("mean_satisfaction"), "completed",
        (F.col("completed") / F.col("n")).alias("completion_rate"), "added", "corrected",
    )


CARRIER_SCORECARD_RESTATED_SQL = """
WITH r AS (SELECT *, last_day((received_at AT TIME ZONE 'UTC')::DATE) AS came FROM flight_survey),
d AS (SELECT DISTINCT came AS as_of FROM r),
k AS (SELECT as_of, r.*, row_number() OVER (PARTITION BY as_of, row_id ORDER BY received_at DESC, satisfaction DESC NULLS LAST,
               airline_name DESC NULLS LAST, date_trunc('month', flight_date) DESC, coalesce(flight_cancelled = 'No', false) DESC) AS place,
             min(came) OVER (PARTITION BY as_of, row_id) AS first_came FROM d JOIN r ON came <= as_of)
SELECT airline_name, date_trunc('month', flight_date)::DATE AS month, as_of, count(*)::BIGINT AS n, avg(satisfaction) AS mean_satisfaction,
       count(*) FILTER (flight_cancelled = 'No')::BIGINT AS completed, count(*) FILTER (flight_cancelled = 'No') / count(*) AS completion_rate,
       count(*) FILTER (first_came = as_of)::BIGINT AS added, count(*) FILTER (came = as_of AND first_came < as_of)::BIGINT AS corrected
FROM k WHERE place = 1 AND airline_name IS NOT NULL GROUP BY ALL
"""


def survey_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` responses by (row_id, received_at) with their position ``pos``."""
    survey = read_table(spark, folder, SURVEY)
    top = aggregate.top_k(survey, [F.col("row_id").asc(), F.col("received_at").asc()], n, "pos")
    return top.select("pos", *survey.columns)


SURVEY_PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY row_id, received_at))::INT AS pos, *
FROM flight_survey ORDER BY row_id, received_at LIMIT 5
"""


def survey_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per survey column, the columns holding any, and a '*' total row."""
    survey = read_table(spark, folder, SURVEY)
    return aggregate.null_profile(survey)


def _null_profile_sql() -> str:
    from statframe.schemas import FLIGHT_SURVEY

    parts = []
    for f in FLIGHT_SURVEY.fields:
        cond = f"{f.name} IS NULL"
        if f.dataType.simpleString() == "double":
            cond += f" OR isnan({f.name})"
        parts.append(f"SELECT '{f.name}' AS \"column\", count(*) FILTER (WHERE {cond}) AS c FROM flight_survey")
    body = " UNION ALL ".join(parts)
    return (
        f"WITH p AS ({body}) SELECT \"column\", c::BIGINT AS null_cells, c > 0 AS has_nulls FROM p "
        "UNION ALL SELECT '*', sum(c)::BIGINT, sum(c) > 0 FROM p"
    )


SURVEY_NULL_PROFILE_SQL = _null_profile_sql()


def survey_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing survey cell becomes 0 (numbers) or '0' (text), as before modelling."""
    from statframe.operators.clean import fill_missing

    survey = read_table(spark, folder, SURVEY)
    return fill_missing(survey, keep=["row_id"])


def _fill_missing_sql() -> str:
    from statframe.schemas import FLIGHT_SURVEY

    cols = []
    for f in FLIGHT_SURVEY.fields:
        t = f.dataType.simpleString()
        if f.name == "row_id" or t in ("date", "timestamp"):
            cols.append(f.name)
        elif t == "double":
            cols.append(f"CASE WHEN {f.name} IS NULL OR isnan({f.name}) THEN 0.0 ELSE {f.name} END AS {f.name}")
        elif t == "string":
            cols.append(f"coalesce({f.name}, '0') AS {f.name}")
        else:
            cols.append(f"coalesce({f.name}, 0) AS {f.name}")
    return "SELECT " + ", ".join(cols) + " FROM flight_survey"


SURVEY_FILL_MISSING_SQL = _fill_missing_sql()

SUMMARY_COLUMNS = [
    "satisfaction", "age", "price_sensitivity", "year_of_first_flight", "no_of_flights_pa",
    "shopping_amount_at_airport", "eating_and_drinking_at_airport", "day_of_month",
    "departure_delay_minutes", "arrival_delay_minutes", "flight_time_minutes", "flight_distance",
]


def survey_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Type, count, min, interpolated quartiles, mean and max of each numeric column."""
    from statframe.operators.stats import table_summary

    survey = read_table(spark, folder, SURVEY)
    return table_summary(survey, SUMMARY_COLUMNS)


def _summary_sql() -> str:
    from statframe.schemas import FLIGHT_SURVEY

    parts = []
    for f in FLIGHT_SURVEY.fields:
        if f.name not in SUMMARY_COLUMNS:
            continue
        t = "double" if f.dataType.simpleString() == "double" else "int"
        v = f"{f.name}::DOUBLE"
        parts.append(
            f"SELECT '{f.name}' AS \"column\", '{t}' AS data_type, count({v})::BIGINT AS n, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, avg({v}) AS mean, "
            f"quantile_cont({v}, 0.75) AS q3, max({v}) AS max FROM flight_survey"
        )
    return " UNION ALL ".join(parts)


SURVEY_TABLE_SUMMARY_SQL = _summary_sql()


def survey_summary_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """The column summary with sketched quartiles (rank error ≤ n/accuracy), for huge tables."""
    from statframe.operators.stats import table_summary

    survey = read_table(spark, folder, SURVEY)
    return table_summary(survey, SUMMARY_COLUMNS, approx=True, accuracy=accuracy).drop("data_type")


# --- profiles ---------------------------------------------------------------------------

PROFILE_DIMENSIONS = [
    "gender", "age", "price_sensitivity", "airline_status", "type_of_travel",
    "flight_cancelled", "arrival_delay_greater_5_mins", "destination_state", "origin_state",
    "day_of_month", "no_of_flights_pa", "flight_distance", "shopping_amount_at_airport",
    "eating_and_drinking_at_airport",
]


def satisfaction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean satisfaction and responses for every level of fourteen dimensions, one scan."""
    survey = read_table(spark, folder, SURVEY)
    return aggregate.dimension_profile(survey, PROFILE_DIMENSIONS, "satisfaction")


def carrier_dimension_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The satisfaction profile per carrier, in the same single scan."""
    survey = read_table(spark, folder, SURVEY).where(F.col("airline_name").isNotNull())
    return aggregate.dimension_profile(survey, PROFILE_DIMENSIONS, "satisfaction", keys=["airline_name"])


def _profile_sql(keys: str = "") -> str:
    from statframe.schemas import FLIGHT_SURVEY

    types = {f.name: f.dataType.simpleString() for f in FLIGHT_SURVEY.fields}
    parts = []
    where = " WHERE airline_name IS NOT NULL" if keys else ""
    for d in PROFILE_DIMENSIONS:
        level = f"{d}::VARCHAR"
        parts.append(
            f"SELECT {keys}'{d}' AS dimension, {level} AS level, count(*)::BIGINT AS n, "
            f"avg(satisfaction) AS mean_satisfaction FROM flight_survey{where} GROUP BY {keys}{level}"
        )
    assert all(types[d] in ("string", "int", "double") for d in PROFILE_DIMENSIONS)
    return " UNION ALL ".join(parts)


SATISFACTION_PROFILE_SQL = _profile_sql()
CARRIER_DIMENSION_PROFILE_SQL = _profile_sql("airline_name, ")


def carrier_gap_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why a carrier scores differently from all others: its passengers, or their scores.

    For every dimension of the profile, ``mix_effect`` is the part of the gap in mean
    satisfaction that comes from having other passengers, and ``score_effect`` the part that
    comes from equal passengers scoring differently. They add up to ``gap``. A level that
    one side lacks takes the other side's mean. With one carrier only, all three are null.
    """
    scored = read_table(spark, folder, SURVEY).where("airline_name is not null and satisfaction is not null")
    total = lambda c, *keys: F.sum(c).over(Window.partitionBy(*keys))
    level, carrier = ("dimension", "level"), ("airline_name", "dimension")
    levels = (
        aggregate.dimension_profile(scored, PROFILE_DIMENSIONS, "satisfaction", keys=["airline_name"])
        .withColumn("s", F.col("n") * F.col("mean_satisfaction"))
        .select(
            *carrier, "n", "s",
            (total("n", *level) - F.col("n")).alias("n_rest"), (total("s", *level) - F.col("s")).alias("s_rest"),
            total("n", *carrier).alias("n_own"), total("s", *carrier).alias("s_own"),
            total("n", "dimension").alias("n_all"), total("s", "dimension").alias("s_all"),
        )
        .withColumn("n_others", F.nullif(F.col("n_all") - F.col("n_own"), F.lit(0)))
    )
    own_mean = F.col("s") / F.col("n")
    rest_mean = F.coalesce(F.col("s_rest") / F.nullif("n_rest", F.lit(0)), own_mean)
    own_share, rest_share = F.col("n") / F.col("n_own"), F.col("n_rest") / F.col("n_others")
    # levels that the carrier lacks have no row here: all they hold is what the others' total has besides
    unmatched = (F.first("s_all") - F.sum(F.col("s") + F.col("s_rest"))) / F.first("n_others")
    return levels.groupBy(*carrier).agg(
        F.sum("n").alias("n"),
        (F.first("s_own") / F.first("n_own") - (F.first("s_all") - F.first("s_own")) / F.first("n_others")).alias("gap"),
        (F.sum((own_share - rest_share) * (own_mean + rest_mean) / 2) - unmatched).alias("mix_effect"),
        F.sum((own_mean - rest_mean) * (own_share + rest_share) / 2).alias("score_effect"),
    )


CARRIER_GAP_DRIVERS_SQL = (
    "WITH p AS (SELECT *, n * mean_satisfaction AS s FROM ("
    + CARRIER_DIMENSION_PROFILE_SQL.replace("IS NOT NULL", "IS NOT NULL AND satisfaction IS NOT NULL")
    + """)),
l AS (SELECT dimension, level, sum(n) AS n, sum(s) AS s FROM p GROUP BY ALL),
t AS (SELECT dimension, sum(n) AS n, sum(s) AS s FROM p GROUP BY ALL),
c AS (SELECT airline_name, dimension, sum(n) AS n, sum(s) AS s FROM p GROUP BY ALL),
g AS (SELECT c.airline_name, c.dimension, c.n AS n_own, nullif(t.n - c.n, 0) AS n_others, c.s AS s_own, t.s - c.s AS s_others,
             coalesce(p.n, 0) AS a, coalesce(p.s, 0) AS sa, l.n - coalesce(p.n, 0) AS b, l.s - coalesce(p.s, 0) AS sb
      FROM c JOIN t USING (dimension) JOIN l USING (dimension)
      LEFT JOIN p ON p.airline_name = c.airline_name AND p.dimension = c.dimension AND p.level IS NOT DISTINCT FROM l.level),
m AS (SELECT *, CASE WHEN a > 0 THEN sa / a ELSE sb / b END AS ma, CASE WHEN b > 0 THEN sb / b ELSE sa / a END AS mb FROM g)
SELECT airline_name, dimension, max(n_own)::BIGINT AS n, max(s_own / n_own - s_others / n_others) AS gap,
       sum((a / n_own - b / n_others) * (ma + mb) / 2) AS mix_effect,
       sum((ma - mb) * (a / n_own + b / n_others) / 2) AS score_effect
FROM m GROUP BY ALL
"""
)


# --- geography ----------------------------------------------------------------------------

def city_flows(survey: DataFrame) -> DataFrame:
    """``(city, city_lower, departures, arrivals)`` over the given survey rows."""
    flows = aggregate.flow_counts(survey, "origin_city", "destination_city", place="city")
    return flows.select("city", F.lower("city").alias("city_lower"), "departures", "arrivals")


def city_flow_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per city; cities seen on one side only are kept with 0."""
    return city_flows(read_table(spark, folder, SURVEY))


CITY_FLOW_COUNTS_SQL = """
WITH s AS (
  SELECT origin_city AS city, 1 AS dep, 0 AS arr FROM flight_survey WHERE origin_city IS NOT NULL
  UNION ALL
  SELECT destination_city, 0, 1 FROM flight_survey WHERE destination_city IS NOT NULL)
SELECT city, lower(city) AS city_lower, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
FROM s GROUP BY city
"""


def state_rollup(flows: DataFrame, state_codes: DataFrame) -> DataFrame:
    """City flows summed by state (from the city's two-letter suffix) with a grand total.

    ``level`` is 'city', 'state' or 'total'. Cities with an unknown code count under a
    null state name.
    """
    from statframe.operators.geo import region_lookup, state_suffix

    coded = region_lookup(flows.withColumn("state_code", state_suffix("city")), "state_code", state_codes)
    rolled = coded.rollup("state_name", "city").agg(
        F.sum("departures").cast("long").alias("departures"),
        F.sum("arrivals").cast("long").alias("arrivals"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "state_name", "city", "departures", "arrivals")


def state_flow_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per city, per state and in total."""
    flows = city_flows(read_table(spark, folder, SURVEY))
    return state_rollup(flows, read_table(spark, folder, "state_codes"))


STATE_FLOW_ROLLUP_SQL = f"""
WITH f AS ({CITY_FLOW_COUNTS_SQL}),
c AS (SELECT f.*, s.name AS state_name FROM f LEFT JOIN state_codes s ON right(f.city, 2) = s.code)
SELECT CASE WHEN grouping(state_name, city) = 0 THEN 'city'
            WHEN grouping(state_name, city) = 1 THEN 'state' ELSE 'total' END AS level,
       state_name, city, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals
FROM c GROUP BY ROLLUP (state_name, city)
"""


def state_map_table(spark: SparkSession, folder: str) -> DataFrame:
    """State departures and arrivals attached to every outline vertex of the state."""
    from statframe.operators.geo import region_map_table

    rollup = state_flow_rollup(spark, folder).where(F.col("level") == "state")
    return region_map_table(
        rollup, "state_name", read_table(spark, folder, "state_outlines"), ["departures", "arrivals"]
    )


STATE_MAP_TABLE_SQL = f"""
WITH r AS ({STATE_FLOW_ROLLUP_SQL}),
s AS (SELECT lower(state_name) AS region, departures, arrivals FROM r
      WHERE level = 'state' AND state_name IS NOT NULL)
SELECT o.region, o.vertex, o.lon, o.lat, coalesce(s.departures, 0)::BIGINT AS departures,
       coalesce(s.arrivals, 0)::BIGINT AS arrivals
FROM state_outlines o LEFT JOIN s ON o.region = s.region
"""


def city_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates for every survey city from stored place-search answers; unmatched kept."""
    from statframe.operators.geo import geocode_join

    cities = city_flows(read_table(spark, folder, SURVEY)).select("city")
    return geocode_join(cities, "city", read_table(spark, folder, "geo_responses")).select(
        "city", "address", "lon", "lat", "hits"
    )


def carrier_geography(
    spark: SparkSession,
    folder: str,
    carrier: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One carrier's traffic by city with state names and coordinates.

    Writes the state roll-up (with its total row) and the map table below ``out_dir``
    (default: the shared work folder) and returns the city table. Without ``carrier``
    the carrier with the lowest completion rate among the three busiest is chosen.
    """
    from statframe.operators.geo import (
        geocode_join,
        region_lookup,
        region_map_table,
        state_suffix,
    )
    survey = read_table(spark, folder, SURVEY)
    if carrier is None:
        card = carrier_scorecard(spark, folder)
        pick = card.where(F.col("rank_share") <= 3).orderBy("completion_rate", "airline_name").first()
        carrier = pick["airline_name"] if pick else None
    flows = city_flows(survey.where(F.col("airline_name") == F.lit(carrier)))
    codes = read_table(spark, folder, "state_codes")
    cities = region_lookup(flows.withColumn("state_code", state_suffix("city")), "state_code", codes)
    located = geocode_join(cities, "city", read_table(spark, folder, "geo_responses"))
    result = located.select("city", "departures", "arrivals", "state_code", "state_name", "lon", "lat")

    out = out_dir or work_path(spark, "carrier_geography")
    rollup = state_rollup(flows, codes).where(F.col("level") != "city").drop("city")
    publish(rollup, f"{out}/state_rollup")
    map_table = region_map_table(
        rollup.where(F.col("level") == "state"),
        "state_name",
        read_table(spark, folder, "state_outlines"),
        ["departures", "arrivals"],
    )
    publish(map_table, f"{out}/map_table")
    return result


# --- encoding and splitting ---------------------------------------------------------------

LEVEL_CODES = {"airline_status": "status_code", "type_of_travel": "travel_code", "travel_class": "class_code"}


def encode_survey(survey: DataFrame) -> DataFrame:
    """Numeric flags and alphabetical level codes next to every survey column."""
    from statframe.operators.clean import indicator, ordinal_encode

    flagged = survey.withColumns(
        {
            "gender_f": indicator("gender", "Female"),
            "cancelled": indicator("flight_cancelled", "Yes"),
            "late_arrival": indicator("arrival_delay_greater_5_mins", "Yes"),
        }
    )
    return ordinal_encode(flagged, LEVEL_CODES)


def survey_feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Yes/no and gender flags and alphabetical level codes for modelling."""
    encoded = encode_survey(read_table(spark, folder, SURVEY))
    return encoded.select(
        "row_id", "satisfaction", "gender_f", "cancelled", "late_arrival",
        "status_code", "travel_code", "class_code",
    )


SURVEY_FEATURE_ENCODING_SQL = """
WITH st AS (SELECT airline_status, row_number() OVER (ORDER BY airline_status)::INT AS c
            FROM (SELECT DISTINCT airline_status FROM flight_survey WHERE airline_status IS NOT NULL)),
tt AS (SELECT type_of_travel, row_number() OVER (ORDER BY type_of_travel)::INT AS c
       FROM (SELECT DISTINCT type_of_travel FROM flight_survey WHERE type_of_travel IS NOT NULL)),
cl AS (SELECT travel_class, row_number() OVER (ORDER BY travel_class)::INT AS c
       FROM (SELECT DISTINCT travel_class FROM flight_survey WHERE travel_class IS NOT NULL))
SELECT s.row_id, s.satisfaction,
       (s.gender = 'Female')::INT AS gender_f,
       (s.flight_cancelled = 'Yes')::INT AS cancelled,
       (s.arrival_delay_greater_5_mins = 'Yes')::INT AS late_arrival,
       st.c AS status_code, tt.c AS travel_code, cl.c AS class_code
FROM flight_survey s
LEFT JOIN st ON s.airline_status = st.airline_status
LEFT JOIN tt ON s.type_of_travel = tt.type_of_travel
LEFT JOIN cl ON s.travel_class = cl.travel_class
"""


def survey_exact_split(spark: SparkSession, folder: str, seed: int = 1234) -> DataFrame:
    """Exactly floor(2m/3) of the m distinct responses train, the rest test, reproducibly."""
    from statframe.operators.split import exact_split

    survey = read_table(spark, folder, SURVEY).select("row_id")
    return exact_split(survey, "row_id", seed).select("row_id", "u", "side")


SURVEY_EXACT_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT row_id,
               ('0x' || substr(md5('1234:' || row_id::VARCHAR), 1, 8))::UBIGINT::DOUBLE / 4294967296.0 AS u
             FROM flight_survey),
r AS (SELECT row_id, u, row_number() OVER (ORDER BY u, row_id) AS rn, count(*) OVER () AS m FROM ids)
SELECT f.row_id, r.u, CASE WHEN r.rn <= (2 * r.m) // 3 THEN 'train' ELSE 'test' END AS side
FROM flight_survey f JOIN r ON f.row_id = r.row_id
"""


# --- ingestion ----------------------------------------------------------------------------

def latest_responses(survey: DataFrame) -> DataFrame:
    """One row per row_id: latest received_at, then highest satisfaction (null lowest)."""
    from statframe.operators.clean import latest_version

    deduped = latest_version(survey, "row_id", [F.col("received_at"), F.col("satisfaction")])
    return deduped.select(*survey.columns)


def survey_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load raw responses with the declared schema and write the clean survey table.

    Writes the per-column null counts of the raw rows to ``<out>/null_report`` and the
    latest version of every response to ``<out>/survey``. Every run publishes a new
    version that replaces the previous one for readers (``read_published``), so reruns
    leave the same table and never append. Returns the clean table.
    """
    out = out_dir or work_path(spark, "survey_ingest")
    raw = read_table(spark, folder, SURVEY)
    publish(aggregate.null_profile(raw, total_label=None).where("has_nulls"), f"{out}/null_report")
    return spark.read.parquet(publish(latest_responses(raw), f"{out}/survey"))
