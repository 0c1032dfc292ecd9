"""Reference SQL (DuckDB dialect) for the decomposition job."""

from lodestone.plans.rentals_sql import RENTAL_OUTAGE_INTERPOLATION_SQL

RENTAL_SEASONAL_DECOMPOSITION_SQL = "WITH s AS (" + RENTAL_OUTAGE_INTERPOLATION_SQL + r"""),
y AS (SELECT station_id, date_time, rented_bike_count + 1 AS y,
             row_number() OVER (PARTITION BY station_id ORDER BY date_time) - 1 AS pos,
             count(*) OVER (PARTITION BY station_id) AS n
      FROM s WHERE rented_bike_count IS NOT NULL),
t AS (SELECT *, CASE WHEN pos >= 12 AND pos < n - 12 THEN
        (sum(y) OVER (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
         - 0.5 * lag(y, 12) OVER (PARTITION BY station_id ORDER BY date_time)
         - 0.5 * lead(y, 12) OVER (PARTITION BY station_id ORDER BY date_time)) / 24 END AS trend,
        pos % 24 AS phase
      FROM y),
ph AS (SELECT station_id, phase, avg(y / trend) AS s_p FROM t WHERE trend IS NOT NULL
       GROUP BY station_id, phase),
sn AS (SELECT station_id, phase, s_p / avg(s_p) OVER (PARTITION BY station_id) AS seasonal FROM ph)
SELECT t.station_id, t.date_time, t.y, t.trend, sn.seasonal, t.y / (t.trend * sn.seasonal) AS resid
FROM t LEFT JOIN sn ON t.station_id = sn.station_id AND t.phase = sn.phase
"""
