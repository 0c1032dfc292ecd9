"""Reference SQL (DuckDB dialect) stating what the rental jobs return."""

from lodestone.plans.rentals import CORR_COLUMNS, QUANTILE_PROBS

TYPED_RENTALS_CTE = r"""
p AS (
  SELECT station_id, CAST(strptime(date, '%d/%m/%Y') AS DATE) AS date, rented_bike_count,
         CAST(hour AS VARCHAR) AS hour, temperature_c AS temperature, humidity_pct AS humidity,
         wind_speed_ms AS wind_speed, visibility_10m AS visability,
         dew_point_temperature_c AS dew_point, solar_radiation_mj_m2 AS solar_radiation,
         rainfall_mm AS rainfall, snowfall_cm AS snowfall, seasons AS season, holiday,
         functioning_day, strptime(date, '%d/%m/%Y') + hour * INTERVAL 1 HOUR AS date_time
  FROM rental_hours)
"""

RENTAL_HOURS_PREPARATION_SQL = "WITH " + TYPED_RENTALS_CTE + " SELECT * FROM p"

RENTAL_DAILY_ROLLUP_SQL = "WITH " + TYPED_RENTALS_CTE + r"""
SELECT station_id, date, CAST(sum(rented_bike_count) AS BIGINT) AS total,
       CAST(max(rented_bike_count) AS BIGINT) AS peak, CAST(count(*) AS BIGINT) AS n_hours
FROM p GROUP BY station_id, date
"""

SQL_VIEW_AGGREGATE_SQL = "WITH " + TYPED_RENTALS_CTE + r"""
SELECT season, holiday, CAST(sum(rented_bike_count) AS BIGINT) AS total,
       CAST(count(*) AS BIGINT) AS n
FROM p GROUP BY season, holiday ORDER BY season, holiday
"""


def _corr_sql() -> str:
    parts = []
    for a in CORR_COLUMNS:
        for b in CORR_COLUMNS:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            if a == b:
                corr = f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_count({y}, {x}) >= 2 THEN 1.0 END"
            else:
                corr = (f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                        f"AND regr_count({y}, {x}) >= 2 THEN greatest(-1.0, least(1.0, "
                        f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {corr} AS corr, "
                         f"CAST(regr_count({y}, {x}) AS BIGINT) AS n FROM p")
    return "WITH " + TYPED_RENTALS_CTE + "\n" + "\nUNION ALL ".join(parts)


RENTAL_CORRELATION_MATRIX_SQL = _corr_sql()

RENTAL_TEMPERATURE_SCATTER_CELLS_SQL = "WITH " + TYPED_RENTALS_CTE + r""",
d AS (SELECT * FROM p WHERE temperature IS NOT NULL AND rented_bike_count IS NOT NULL),
b AS (SELECT min(temperature) AS x0, max(temperature) AS x1,
             min(rented_bike_count) AS y0, max(rented_bike_count) AS y1 FROM d)
SELECT season,
       CAST(CASE WHEN x1 = x0 THEN 1 ELSE least(floor((temperature - x0) / (x1 - x0) * 20) + 1, 20) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y1 = y0 THEN 1 ELSE least(floor((rented_bike_count - y0) / (y1 - y0) * 20) + 1, 20) END AS INTEGER) AS y_bin,
       CAST(count(*) AS BIGINT) AS n
FROM d, b GROUP BY ALL
"""

RENTAL_HOURLY_MEAN_LINE_SQL = "WITH " + TYPED_RENTALS_CTE + r""",
g AS (SELECT season, hour, count(*) AS n, avg(rented_bike_count) AS mean,
             stddev_samp(rented_bike_count) AS sd, sum(rented_bike_count) AS s
      FROM p WHERE rented_bike_count IS NOT NULL GROUP BY season, hour)
SELECT season, hour, CAST(n AS BIGINT) AS n, mean,
       CASE WHEN n > 1 THEN sd END AS sd,
       CASE WHEN n > 1 THEN mean - 1.96 * sd / sqrt(n) END AS lo,
       CASE WHEN n > 1 THEN mean + 1.96 * sd / sqrt(n) END AS hi,
       sum(s) OVER () / sum(n) OVER () AS overall
FROM g
"""

RENTAL_QUANTILE_CURVE_SQL = "WITH " + TYPED_RENTALS_CTE + r""",
q AS (SELECT season, quantile_cont(CAST(rented_bike_count AS DOUBLE), [""" + ", ".join(
    repr(p) for p in QUANTILE_PROBS) + r"""]) AS qs FROM p GROUP BY season)
SELECT season, CAST([""" + ", ".join(repr(p) for p in QUANTILE_PROBS) + r"""][i] AS DOUBLE) AS p,
       qs[i] AS value
FROM q, range(1, """ + str(len(QUANTILE_PROBS) + 1) + r""") t(i)
"""

RENTAL_HOUR_BUCKET_BOX_STATS_SQL = "WITH " + TYPED_RENTALS_CTE + r""",
d AS (
  SELECT CAST(rented_bike_count AS DOUBLE) AS v,
         CASE WHEN CAST(hour AS INTEGER) = 8 THEN 'Morning_Peak'
              WHEN CAST(hour AS INTEGER) IN (17, 18, 19) THEN 'Evening_Peak'
              WHEN CAST(hour AS INTEGER) BETWEEN 2 AND 6 THEN 'Off_Peak'
              WHEN CAST(hour AS INTEGER) IN (0, 1, 7, 9, 10, 11, 12, 13, 14, 15, 20, 21, 22, 23) THEN 'Regular'
         END AS hour_cat
  FROM p WHERE functioning_day = 'Yes' AND rented_bike_count IS NOT NULL),
q AS (SELECT hour_cat, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM d WHERE hour_cat IS NOT NULL GROUP BY hour_cat),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.hour_cat, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       min(v) FILTER (WHERE v >= lf AND v <= hf) AS lower_whisker,
       max(v) FILTER (WHERE v >= lf AND v <= hf) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < lf OR v > hf) AS BIGINT) AS n_outliers
FROM f JOIN d ON f.hour_cat = d.hour_cat
GROUP BY f.hour_cat, f.n, f.q1, f.median, f.q3
"""

RENTAL_OUTAGE_INTERPOLATION_SQL = "WITH " + TYPED_RENTALS_CTE + r""",
h AS (SELECT station_id, date_time, max(rented_bike_count) AS cnt,
             bool_or(functioning_day = 'No') AS imputed
      FROM p GROUP BY station_id, date_time),
k AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY date_time) AS pos,
             CASE WHEN NOT imputed THEN CAST(cnt AS DOUBLE) END AS known FROM h),
n AS (SELECT *,
        last_value(known IGNORE NULLS) OVER w1 AS pv,
        last_value(CASE WHEN known IS NOT NULL THEN pos END IGNORE NULLS) OVER w1 AS pp,
        first_value(known IGNORE NULLS) OVER w2 AS nv,
        first_value(CASE WHEN known IS NOT NULL THEN pos END IGNORE NULLS) OVER w2 AS np
      FROM k
      WINDOW w1 AS (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, date_time,
       CASE WHEN known IS NOT NULL THEN known
            WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp)
            WHEN pv IS NOT NULL THEN pv END AS rented_bike_count,
       imputed
FROM n
"""

RENTAL_BASELINE_METRICS_SQL = "WITH " + TYPED_RENTALS_CTE + r""",
d AS (SELECT station_id, hour, CAST(rented_bike_count AS DOUBLE) AS y FROM p WHERE functioning_day = 'Yes'),
s AS (SELECT *, avg(y) OVER (PARTITION BY station_id, hour) AS yhat FROM d),
m AS (SELECT station_id, count(*) AS n, avg(abs(y - yhat)) AS mae, avg((y - yhat) ^ 2) AS mse,
             sum((y - yhat) ^ 2) AS sse, var_pop(y) * count(*) AS sst
      FROM s GROUP BY GROUPING SETS ((station_id), ()))
SELECT station_id, CAST(n AS BIGINT) AS n, mae, mse, sqrt(mse) AS rmse,
       CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2
FROM m
"""

RENTAL_DESIGN_MATRIX_SQL = "WITH " + TYPED_RENTALS_CTE + r"""
SELECT station_id, date_time, rented_bike_count, temperature, wind_speed, visability,
       solar_radiation, rainfall, snowfall,
       CAST(isodow(date) >= 6 AS INTEGER) AS weekend_yes,
       CAST(coalesce(season = 'Spring', false) AS INTEGER) AS spring,
       CAST(coalesce(season = 'Summer', false) AS INTEGER) AS summer,
       CAST(coalesce(season = 'Winter', false) AS INTEGER) AS winter,
       CAST(coalesce(holiday = 'No Holiday', false) AS INTEGER) AS no_holiday,
       """ + ",\n       ".join(f"CAST(coalesce(hour = '{h}', false) AS INTEGER) AS hour_{h}"
                             for h in range(1, 24)) + r"""
FROM p WHERE functioning_day = 'Yes'
"""

RENTAL_WEATHER_DAY_TYPES_SQL = "WITH " + TYPED_RENTALS_CTE + r""",
d AS (SELECT station_id, date, sum(rented_bike_count) AS total, avg(temperature) AS t,
             bool_or(rainfall > 0) AS rain, bool_or(snowfall > 0) AS snow,
             count(*) FILTER (WHERE functioning_day = 'No') AS off
      FROM p GROUP BY station_id, date),
k AS (SELECT CASE WHEN t < 0 THEN 'below 0' WHEN t < 10 THEN '0 to 10' WHEN t < 20 THEN '10 to 20'
                  ELSE '20 and above' END AS temp_band,
             coalesce(rain, false) AS rain, coalesce(snow, false) AS snow, CAST(total AS DOUBLE) AS total
      FROM d WHERE off = 0 AND t IS NOT NULL)
SELECT temp_band, rain, snow, CAST(count(*) AS BIGINT) AS n_days, avg(total) AS mean_total,
       quantile_cont(total, 0.25) AS q25_total, quantile_cont(total, 0.5) AS median_total,
       quantile_cont(total, 0.75) AS q75_total
FROM k GROUP BY temp_band, rain, snow
"""

RENTAL_STATION_HOUR_PROFILE_SQL = "WITH " + TYPED_RENTALS_CTE + r""",
h AS (SELECT station_id, date_time, max(rented_bike_count) AS rented_bike_count,
             max(CAST(functioning_day = 'No' AS INTEGER)) AS off
      FROM p WHERE rented_bike_count IS NOT NULL GROUP BY ALL),
d AS (SELECT station_id, CAST(hour(date_time) AS INTEGER) AS hour, rented_bike_count,
             sum(rented_bike_count) OVER (PARTITION BY station_id, CAST(date_time AS DATE)) AS total,
             sum(off) OVER (PARTITION BY station_id, CAST(date_time AS DATE)) AS off
      FROM h)
SELECT station_id, hour, CAST(count(*) AS BIGINT) AS n_days,
       avg(rented_bike_count / total) AS mean_share,
       stddev_samp(rented_bike_count / total) AS std_share,
       avg(rented_bike_count) AS mean_count
FROM d WHERE off = 0 AND total > 0 GROUP BY station_id, hour
"""

RENTAL_CHECKED_PUBLISH_SQL = r"""
SELECT station_id, date, hour, temperature_c, dew_point_temperature_c, 'dew_point' AS reason
FROM rental_hours WHERE dew_point_temperature_c > temperature_c
UNION ALL
SELECT station_id, date, hour, temperature_c, dew_point_temperature_c, 'time'
FROM rental_hours
WHERE NOT coalesce(regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(date, '%d/%m/%Y') IS NOT NULL
                   AND hour BETWEEN 0 AND 23, false)
"""
