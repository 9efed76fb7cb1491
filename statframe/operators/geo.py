"""Places: state lookup by code, stored place-search answers, outlines for maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A stored place-search answer: a JSON array of hits with text coordinates.
HITS_SCHEMA = "array<struct<lat:string,lon:string,display_name:string>>"


def state_suffix(city: Column | str, n: int = 2) -> Column:
    """The last ``n`` characters of a "City, XX" string."""
    c = F.col(city) if isinstance(city, str) else city
    return F.right(c, F.lit(n))


def region_lookup(df: DataFrame, code_col: str, regions: DataFrame, name_col: str = "state_name") -> DataFrame:
    """Left-join the region name for a code; unknown codes give null.

    ``regions`` is a code table of at most 26² two-letter codes, so it is broadcast.
    """
    lookup = regions.select(F.col("code").alias("_code"), F.col("name").alias(name_col))
    return df.join(F.broadcast(lookup), df[code_col] == lookup["_code"], "left").drop("_code")


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per address with the first hit's coordinates and the number of hits.

    Bodies that are not one JSON array, are cut short or are ``[]`` give null coordinates
    and 0 hits. When one address has several bodies, a body with coordinates wins.
    """
    # The parser stops after the first value. Only a single one fits both into a list and an object.
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{HITS_SCHEMA}>")
    named = F.from_json(F.concat(F.lit('{"hits":'), "body", F.lit("}")), f"hits {HITS_SCHEMA}")
    hits = F.when(F.get(listed, F.lit(0)).isNotNull(), named["hits"])

    def number(field: str) -> Column:
        text = F.try_element_at(F.col("_hits"), F.lit(1))[field]
        return F.when(text.rlike(r"\A\s*[-+]?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?\s*\z"), text.try_cast("double"))

    parsed = responses.select(
        "address",
        hits.alias("_hits"),
    ).select(
        "address",
        number("lon").alias("lon"),
        number("lat").alias("lat"),
        F.coalesce(F.size(F.col("_hits")), F.lit(0)).cast("int").alias("hits"),
    ).withColumn("hits", F.greatest(F.col("hits"), F.lit(0)))
    usable = (F.col("lon").isNotNull() & F.col("lat").isNotNull()).cast("int")
    return parsed.groupBy("address").agg(
        F.max_by(F.struct("lon", "lat", "hits"), F.struct(usable, F.col("hits"))).alias("_a")
    ).select("address", "_a.lon", "_a.lat", "_a.hits")


def geocode_join(places: DataFrame, place_col: str, responses: DataFrame) -> DataFrame:
    """Attach ``address``, ``lon``, ``lat`` and ``hits`` to every place, keeping unmatched ones.

    The address key is the lower-cased place text.
    """
    answers = parse_responses(responses)
    keyed = places.withColumn("address", F.lower(F.col(place_col)))
    return keyed.join(answers, "address", "left").select(
        *places.columns,
        "address",
        "lon",
        "lat",
        F.coalesce(F.col("hits"), F.lit(0)).alias("hits"),
    )


def region_map_table(totals: DataFrame, name_col: str, outlines: DataFrame, measures: list[str]) -> DataFrame:
    """Attach per-region measures to outline vertices by lower-cased region name.

    Every vertex of every outline is kept; regions without data get 0.
    """
    t = totals.where(F.col(name_col).isNotNull()).select(
        F.lower(F.col(name_col)).alias("region"), *measures
    )
    joined = outlines.join(t, "region", "left")
    return joined.select(
        "region", "vertex", "lon", "lat",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures],
    )
