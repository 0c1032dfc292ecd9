"""Reference SQL (DuckDB dialect) for the specimen distribution and relationship tables."""

from lodestone.plans.specimens import MEASURES, SHORT, TWO_SAMPLE_PROBS

_PROBS = "[" + ", ".join(repr(p) for p in TWO_SAMPLE_PROBS) + "]"

SPECIMEN_BILL_TWO_SAMPLE_QQ_SQL = r"""
WITH a AS (SELECT island, quantile_cont(bill_length_mm, """ + _PROBS + r""") AS ql FROM specimens
           WHERE bill_length_mm IS NOT NULL GROUP BY island),
b AS (SELECT island, quantile_cont(bill_depth_mm, """ + _PROBS + r""") AS qd FROM specimens
      WHERE bill_depth_mm IS NOT NULL GROUP BY island)
SELECT a.island, CAST(""" + _PROBS + r"""[i] AS DOUBLE) AS p, ql[i] AS q_length, qd[i] AS q_depth
FROM a JOIN b USING (island), range(1, """ + str(len(TWO_SAMPLE_PROBS) + 1) + r""") t(i)
"""

SPECIMEN_FLIPPER_DENSITY_SQL = r"""
WITH v AS (SELECT species, flipper_length_mm AS v FROM specimens WHERE flipper_length_mm IS NOT NULL),
s AS (SELECT species, count(*) AS n, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx FROM v
      GROUP BY species HAVING count(*) > 1 AND stddev_samp(v) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT species, n, h, CAST(i + 1 AS INTEGER) AS point,
             (mn - 3 * h) + i * ((mx + 3 * h) - (mn - 3 * h)) / 199.0 AS x
      FROM h, range(200) t(i))
SELECT g.species, g.point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.h) ^ 2) / (g.h * sqrt(2 * pi()))) / g.n AS density
FROM g JOIN v ON g.species = v.species
GROUP BY g.species, g.point, g.x, g.n
"""


def _pair_grid_sql() -> str:
    bins = []
    for m in MEASURES:
        bins.append(f"CASE WHEN {m} IS NULL THEN NULL WHEN b.mx_{m} = b.mn_{m} THEN 1 "
                    f"ELSE CAST(least(floor(({m} - b.mn_{m}) / (b.mx_{m} - b.mn_{m}) * 10) + 1, 10) "
                    f"AS INTEGER) END AS {m}")
    bounds = ", ".join(f"min({m}) AS mn_{m}, max({m}) AS mx_{m}" for m in MEASURES)
    pairs = "\nUNION ALL ".join(
        f"SELECT '{a}' AS a, '{b_}' AS b, species, {a} AS bin_a, {b_} AS bin_b FROM binned"
        for a in MEASURES for b_ in MEASURES)
    return (f"WITH b AS (SELECT {bounds} FROM specimens),\n"
            f"binned AS (SELECT species, {', '.join(bins)} FROM specimens, b),\n"
            f"t AS ({pairs})\n"
            "SELECT a, b, species, bin_a, bin_b, CAST(count(*) AS BIGINT) AS n FROM t "
            "WHERE bin_a IS NOT NULL AND bin_b IS NOT NULL GROUP BY ALL")


SPECIMEN_PAIR_GRID_SQL = _pair_grid_sql()

SPECIMEN_BILL_REGRESSION_LINE_SQL = r"""
WITH g AS (
  SELECT species, regr_slope(bill_depth_mm, bill_length_mm) AS slope,
         regr_intercept(bill_depth_mm, bill_length_mm) AS icpt,
         regr_r2(bill_depth_mm, bill_length_mm) AS r2, regr_count(bill_depth_mm, bill_length_mm) AS n,
         regr_avgx(bill_depth_mm, bill_length_mm) AS xm, regr_sxx(bill_depth_mm, bill_length_mm) AS sxx,
         regr_syy(bill_depth_mm, bill_length_mm) AS syy, regr_sxy(bill_depth_mm, bill_length_mm) AS sxy
  FROM specimens GROUP BY species)
SELECT species,
       CASE WHEN n >= 3 AND sxx > 0 THEN slope END AS slope,
       CASE WHEN n >= 3 AND sxx > 0 THEN icpt END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 THEN r2 END AS r2,
       CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 3 AND sxx > 0 THEN xm END AS x_mean,
       CASE WHEN n >= 3 AND sxx > 0 THEN sxx END AS sxx,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END AS s
FROM g
"""

SPECIMEN_MASS_BOX_OUTLIERS_SQL = r"""
WITH q AS (SELECT species, quantile_cont(body_mass_g, 0.25) AS q1, quantile_cont(body_mass_g, 0.75) AS q3
           FROM specimens WHERE body_mass_g IS NOT NULL GROUP BY species),
f AS (SELECT species, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q)
SELECT s.specimen_id, s.species, s.body_mass_g, f.low_fence, f.high_fence
FROM specimens s JOIN f USING (species)
WHERE s.body_mass_g < f.low_fence OR s.body_mass_g > f.high_fence
"""

SPECIMEN_STANDARDIZE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({m}) AS m_{m}, stddev_pop({m}) AS s_{m}" for m in MEASURES) + " FROM specimens)\nSELECT specimen_id, " + \
    ", ".join(f"CASE WHEN {m} IS NULL THEN NULL WHEN s_{m} = 0 THEN 0.0 ELSE ({m} - m_{m}) / s_{m} END "
              f"AS {SHORT[m]}_z" for m in MEASURES) + " FROM specimens, s"
