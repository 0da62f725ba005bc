"""Checking forecasts against later observations at the same place.

A forecast entry (target time from ``dt_txt``, temperature ``main.temp``) is paired with the
mean ``main.temp`` of the current observations of its location fetched within
[target - 30 min, target + 30 min).

The observed mean depends only on (location, target), and every target is forecast by
many fetches, so the window join runs on the distinct (location, target) pairs only. It
is an equi-join on (location, hour bucket): each target looks in the (at most two) hour
buckets its window touches, then the exact window test filters. No pair of rows is formed
outside a shared location and hour, so a hot location spreads over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.functions import iso_datetime, numeric_text
from lakeflat.plans.forecasts import forecast_entries
from lakeflat.plans.observations import observations


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


HALF_WINDOW_US = 30 * 60 * 1_000_000
HOUR_US = 3600 * 1_000_000


def _micros(c) -> F.Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def forecast_observation_pairs(responses: DataFrame) -> DataFrame:
    """(location_id, fetched_at, target, temp, observed): forecast entries with an observed mean."""
    entries = forecast_entries(responses, ("dt_txt", "temp"), keep=("response_id", "location_id", "fetched_at"))
    forecasts = entries.select(
        "location_id", "fetched_at", iso_datetime("dt_txt").alias("target"), "temp"
    ).where(F.col("target").isNotNull() & F.col("temp").isNotNull())

    obs = observations(responses, ("main",)).select(
        "location_id",
        _micros(F.col("fetched_at")).alias("obs_us"),
        numeric_text("obs.main.temp").alias("obs_temp"),
    ).where(F.col("obs_temp").isNotNull())
    obs = obs.withColumn("hour", F.floor(F.col("obs_us") / HOUR_US))

    targets = forecasts.select("location_id", "target").distinct().withColumn("t_us", _micros(F.col("target")))
    lo = F.floor((F.col("t_us") - HALF_WINDOW_US) / HOUR_US)
    hi = F.floor((F.col("t_us") + HALF_WINDOW_US - 1) / HOUR_US)
    probes = targets.select("location_id", "target", "t_us", F.explode(F.sequence(lo, hi)).alias("hour"))
    matched = probes.join(obs, ["location_id", "hour"]).where(
        (F.col("obs_us") >= F.col("t_us") - HALF_WINDOW_US) & (F.col("obs_us") < F.col("t_us") + HALF_WINDOW_US)
    )
    observed = matched.groupBy("location_id", "target").agg(F.avg("obs_temp").alias("observed"))
    return forecasts.join(observed, ["location_id", "target"])


def forecast_error_by_lead(responses: DataFrame) -> DataFrame:
    """Mean absolute and mean signed error (kelvin) of forecasts by lead time in hours.

    lead_hours = 3 x floor((target - fetched_at) / 3 h).
    """
    pairs = forecast_observation_pairs(responses)
    lead = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("target"))
    rows = pairs.select(
        (F.floor(lead / (3 * HOUR_US)) * 3).cast("int").alias("lead_hours"),
        (F.col("temp") - F.col("observed")).alias("err"),
    )
    return rows.groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs("err")).alias("mean_abs_error"),
        F.avg("err").alias("mean_error"),
    )


def forecast_skill_by_location_month(responses: DataFrame) -> DataFrame:
    """Forecast error against observations per location and calendar month of the target,
    to show where and when the forecasts are least reliable (kelvin)."""
    pairs = forecast_observation_pairs(responses)
    err = F.col("temp") - F.col("observed")
    return pairs.groupBy("location_id", F.trunc(F.to_date("target"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(err).alias("mean_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def forecast_bias_correction(responses: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Per location, the least-squares line mapping forecast to observed temperature.

    Fitted for locations with at least ``min_pairs`` pairs whose forecasts are not all
    equal; reports the root mean square error before and after the correction.

    Everything comes from one aggregate of mergeable moments (Spark's ``var_pop`` and
    ``covar_pop`` use numerically stable updates): slope = cov(x, y) / var(x), intercept =
    mean(y) - slope * mean(x), and the least-squares residual mean square is var(y) -
    cov(x, y)^2 / var(x), so no second pass over the pairs is needed. A hot location is
    summarised map-side like any other.
    """
    return fit_corrections(forecast_observation_pairs(responses), min_pairs)


def fit_corrections(pairs: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Per location, the least-squares line from ``temp`` to ``observed`` over ``pairs``
    (see ``forecast_bias_correction``)."""
    pairs = pairs.select("location_id", F.col("temp").alias("x"), F.col("observed").alias("y"))
    moments = pairs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
        F.avg(F.pow(F.col("x") - F.col("y"), 2)).alias("mse_before"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    fitted = moments.where((F.col("n_pairs") >= min_pairs) & (F.col("lo") < F.col("hi"))).withColumn(
        "slope", F.col("cxy") / F.col("vx")
    )
    mse_after = F.greatest(F.col("vy") - F.col("cxy") * F.col("cxy") / F.col("vx"), F.lit(0.0))
    return fitted.select(
        "location_id",
        "n_pairs",
        (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
        "slope",
        F.sqrt("mse_before").alias("rmse_before"),
        F.sqrt(mse_after).alias("rmse_after"),
    )


_PAIRS_SQL = """
WITH docs AS (
  SELECT DISTINCT response_id, location_id, fetched_at, body FROM responses
  WHERE kind = 'forecast' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), lists AS (
  SELECT location_id, fetched_at, json_extract(body, '$.list[*]') AS l FROM docs WHERE json_type(body, '$.list') = 'ARRAY'
), e AS (SELECT location_id, fetched_at, unnest(l) AS e FROM lists),
f AS (
  SELECT location_id, fetched_at,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.dt_txt'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_STRPTIME(json_extract_string(e, '$.dt_txt'), '%Y-%m-%d %H:%M:%S') END AS target,
         TRY_CAST(json_extract_string(e, '$.main.temp') AS DOUBLE) AS temp
  FROM e
), o AS (
  SELECT DISTINCT response_id, location_id, fetched_at, TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS t
  FROM responses WHERE kind = 'current' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), obs AS (
  SELECT g.location_id, g.target, avg(o.t) AS observed
  FROM (SELECT DISTINCT location_id, target FROM f WHERE target IS NOT NULL AND temp IS NOT NULL) g
  JOIN o ON o.location_id = g.location_id
   AND o.fetched_at >= g.target - INTERVAL 30 MINUTE AND o.fetched_at < g.target + INTERVAL 30 MINUTE
  WHERE o.t IS NOT NULL
  GROUP BY g.location_id, g.target
)
SELECT f.location_id, f.fetched_at, f.target, f.temp, obs.observed
FROM f JOIN obs ON f.location_id = obs.location_id AND f.target = obs.target
WHERE f.temp IS NOT NULL
"""

FORECAST_ERROR_BY_LEAD_SQL = f"""
SELECT CAST(3 * floor((epoch_us(target) - epoch_us(fetched_at)) / 10800000000.0) AS INTEGER) AS lead_hours,
       count(*) AS n_pairs, avg(abs(temp - observed)) AS mean_abs_error, avg(temp - observed) AS mean_error
FROM ({_PAIRS_SQL}) GROUP BY 1
"""

FORECAST_SKILL_BY_LOCATION_MONTH_SQL = f"""
SELECT location_id, CAST(date_trunc('month', target) AS DATE) AS month, count(*) AS n_pairs,
       avg(abs(temp - observed)) AS mean_abs_error, avg(temp - observed) AS mean_error,
       sqrt(avg((temp - observed) * (temp - observed))) AS rmse
FROM ({_PAIRS_SQL}) GROUP BY ALL
"""
