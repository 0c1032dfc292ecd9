"""Reference SQL (DuckDB dialect) stating what the funnel jobs return.

Each constant runs over views named after the input tables and is compared
with the Spark job in the tests.
"""

# The cleaned inquiry table as a CTE chain ending in ``c`` (and ``d`` before the stay rules).
CLEANED_INQUIRIES_CTE = r"""
l AS (SELECT DISTINCT * FROM listings),
g AS (SELECT DISTINCT * FROM guests),
j AS (
  SELECT i.*, l.room_type AS room_type_raw, l.listing_neighborhood,
         l.total_reviews AS total_reviews_raw, g.country, g.words_profile
  FROM inquiries i JOIN l ON i.id_listing_anon = l.id_listing_anon
                   JOIN g ON i.id_guest_anon = g.id_guest_anon),
d AS (
  SELECT *,
    ts_booking_at IS NOT NULL AS booked,
    ts_accepted_at_first IS NOT NULL AS approved,
    ts_accepted_at_first IS NULL AS denied,
    ts_reply_at_first IS NOT NULL AS host_responded,
    ts_reply_at_first IS NULL AS no_response_host,
    ts_accepted_at_first IS NOT NULL AND ts_booking_at IS NULL AS user_walked,
    CAST(ds_checkin_first AS DATE) AS checkin_dt,
    CAST(ds_checkout_first AS DATE) AS checkout_dt,
    CAST(ts_interaction_first AS DATE) AS inter_first_dt,
    CAST(date_diff('day', CAST(ds_checkin_first AS DATE), CAST(ds_checkout_first AS DATE)) AS INTEGER) AS los,
    CAST(date_diff('day', CAST(ts_interaction_first AS DATE), CAST(ds_checkin_first AS DATE)) AS INTEGER) AS d2checkin,
    (epoch_us(ts_booking_at) - epoch_us(ts_interaction_first)) / 60000000.0 AS m2book,
    coalesce(total_reviews_raw = 0, false) AS new_prop,
    NULLIF(regexp_extract(room_type_raw, '(\S+)', 1), '') AS room_type,
    trim(guest_user_stage_first, '-') AS stage,
    CASE WHEN total_reviews_raw < 0 THEN 0.0 ELSE total_reviews_raw END AS total_reviews,
    coalesce(m_guests, avg(m_guests) OVER ()) AS m_guests_filled
  FROM j),
c AS (
  SELECT id_guest_anon, id_listing_anon, ts_interaction_first, ts_reply_at_first,
         ts_accepted_at_first, ts_booking_at, ds_checkin_first, ds_checkout_first,
         m_guests_filled AS m_guests, m_interactions,
         m_first_message_length_in_characters AS m_first_mess, contact_channel_first,
         stage AS guest_user_stage_first, room_type, listing_neighborhood, total_reviews,
         country, words_profile, booked, approved, denied, host_responded, no_response_host,
         user_walked, checkin_dt, checkout_dt, inter_first_dt, los, d2checkin, m2book, new_prop
  FROM d
  WHERE NOT (coalesce(year(checkin_dt) >= 2018, false) OR coalesce(checkin_dt < inter_first_dt, false)))
"""

INQUIRY_CLEANING_SQL = "WITH " + CLEANED_INQUIRIES_CTE + " SELECT * FROM c"

BOOKING_CONVERSION_BY_SEGMENT_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r""",
t AS (
  SELECT 'contact_channel_first' AS segment, contact_channel_first AS value, booked FROM c
  UNION ALL SELECT 'room_type', room_type, booked FROM c
  UNION ALL SELECT 'listing_neighborhood', listing_neighborhood, booked FROM c
  UNION ALL SELECT 'country', country, booked FROM c
  UNION ALL SELECT 'guest_user_stage_first', guest_user_stage_first, booked FROM c
  UNION ALL SELECT 'inter_first_dt', strftime(inter_first_dt, '%Y-%m-%d'), booked FROM c)
SELECT segment, value,
       CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS n_bookings,
       CAST(count(*) AS BIGINT) AS n_inquiries,
       round_even(count(*) FILTER (WHERE booked) / count(*) * 1000, 0) / 1000 AS book_pct,
       CAST(count(*) - count(*) FILTER (WHERE booked) AS BIGINT) AS lost_opps
FROM t WHERE value IS NOT NULL GROUP BY segment, value
"""

BOOKING_CONVERSION_LONG_SQL = "WITH w AS (" + BOOKING_CONVERSION_BY_SEGMENT_SQL + r""")
SELECT segment, value, 'bookings' AS type, n_bookings AS freq FROM w
UNION ALL SELECT segment, value, 'inquiries', n_inquiries FROM w
"""

INQUIRY_OUTCOME_BY_CHANNEL_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r""",
o AS (
  SELECT contact_channel_first,
         CASE WHEN no_response_host THEN 'No Response from Host'
              WHEN approved AND NOT booked THEN 'Guest Changed Mind'
              WHEN denied THEN 'Denied' ELSE 'Booked' END AS inq_outcome
  FROM c),
grid AS (
  SELECT * FROM (VALUES ('contact_me'), ('book_it'), ('instant_book')) a(contact_channel_first),
                (VALUES ('Booked'), ('Denied'), ('Guest Changed Mind'), ('No Response from Host')) b(inq_outcome))
SELECT grid.contact_channel_first, grid.inq_outcome, CAST(count(o.inq_outcome) AS BIGINT) AS n
FROM grid LEFT JOIN o ON grid.contact_channel_first = o.contact_channel_first
                     AND grid.inq_outcome = o.inq_outcome
GROUP BY ALL
"""

APPROVAL_STATUS_SHARES_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r""",
a AS (
  SELECT CASE WHEN no_response_host THEN 'Other'
              WHEN contact_channel_first = 'instant_book' THEN 'Instant Book'
              WHEN denied THEN 'Denied' WHEN approved THEN 'Approved' ELSE 'Other' END AS approval
  FROM c)
SELECT approval, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share
FROM a GROUP BY approval
"""

GUEST_JOIN_AUDIT_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM listings), g AS (SELECT DISTINCT * FROM guests),
j AS (SELECT i.id_guest_anon FROM inquiries i JOIN l ON i.id_listing_anon = l.id_listing_anon),
f AS (SELECT j.id_guest_anon AS a, g.id_guest_anon AS b
      FROM j FULL JOIN g ON j.id_guest_anon = g.id_guest_anon),
s AS (SELECT count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS both_,
             count(*) FILTER (WHERE a IS NOT NULL AND b IS NULL) AS left_only,
             count(*) FILTER (WHERE a IS NULL AND b IS NOT NULL) AS right_only FROM f)
SELECT 'both' AS side, CAST(both_ AS BIGINT) AS n FROM s
UNION ALL SELECT 'left_only', CAST(left_only AS BIGINT) FROM s
UNION ALL SELECT 'right_only', CAST(right_only AS BIGINT) FROM s
"""

LEAD_TIME_TOP_ROWS_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r"""
SELECT id_guest_anon, id_listing_anon, ts_interaction_first, checkin_dt, d2checkin
FROM d WHERE d2checkin IS NOT NULL
ORDER BY d2checkin DESC, id_guest_anon, id_listing_anon, ts_interaction_first LIMIT 5
"""

SEGMENT_PIVOT_TABLE_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r"""
SELECT listing_neighborhood,
       CAST(count(*) FILTER (WHERE booked AND contact_channel_first = 'contact_me') AS BIGINT) AS contact_me,
       CAST(count(*) FILTER (WHERE booked AND contact_channel_first = 'book_it') AS BIGINT) AS book_it,
       CAST(count(*) FILTER (WHERE booked AND contact_channel_first = 'instant_book') AS BIGINT) AS instant_book,
       CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS "all"
FROM c WHERE listing_neighborhood IS NOT NULL GROUP BY listing_neighborhood
"""

CONVERSION_OUTER_MERGE_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r""",
b AS (SELECT checkin_dt, count(*) AS bookings FROM c WHERE booked GROUP BY checkin_dt),
q AS (SELECT checkin_dt, count(*) AS inquiries FROM c GROUP BY checkin_dt)
SELECT coalesce(b.checkin_dt, q.checkin_dt) AS checkin_dt, CAST(bookings AS BIGINT) AS bookings,
       CAST(inquiries AS BIGINT) AS inquiries
FROM b FULL JOIN q ON b.checkin_dt = q.checkin_dt
"""

ROOM_TYPE_BY_CHANNEL_COUNTS_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r""",
grid AS (
  SELECT * FROM (VALUES ('Entire'), ('Private'), ('Shared')) a(room_type),
                (VALUES ('contact_me'), ('book_it'), ('instant_book')) b(contact_channel_first))
SELECT grid.room_type, grid.contact_channel_first, CAST(count(c.room_type) AS BIGINT) AS n
FROM grid LEFT JOIN c ON grid.room_type = c.room_type
                     AND grid.contact_channel_first = c.contact_channel_first
GROUP BY ALL
"""

INQUIRY_NUMERIC_DESCRIBE_SQL = r"""
WITH t AS (
  SELECT 'm_guests' AS "column", CAST(m_guests AS DOUBLE) AS v FROM inquiries
  UNION ALL SELECT 'm_interactions', CAST(m_interactions AS DOUBLE) FROM inquiries
  UNION ALL SELECT 'm_first_message_length_in_characters',
                   m_first_message_length_in_characters FROM inquiries)
SELECT "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM t WHERE v IS NOT NULL GROUP BY "column"
"""

GUEST_COUNTRY_COUNTS_SQL = r"""
WITH g AS (SELECT DISTINCT * FROM guests)
SELECT country, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank
FROM g WHERE country IS NOT NULL GROUP BY country
"""

GUEST_KEY_CHECK_SQL = r"""
WITH g AS (SELECT DISTINCT * FROM guests),
k AS (SELECT id_guest_anon, count(*) AS c FROM g GROUP BY id_guest_anon)
SELECT CAST(sum(c) AS BIGINT) AS rows, CAST(count(id_guest_anon) AS BIGINT) AS distinct_ids,
       sum(c) = count(id_guest_anon) AS "unique",
       CAST(count(*) FILTER (WHERE id_guest_anon IS NOT NULL AND c > 1) AS BIGINT) AS repeated_ids
FROM k
"""

GUEST_COUNTRY_CLASSES_SQL = r"""
WITH g AS (SELECT DISTINCT * FROM guests),
n AS (SELECT country, count(*) AS n FROM g WHERE country IS NOT NULL GROUP BY country),
r AS (SELECT *, min(n) OVER () AS mn, max(n) OVER () AS mx FROM n)
SELECT country, CAST(n AS BIGINT) AS n,
       CAST(CASE WHEN mx = mn THEN 1 ELSE least(floor((n - mn) / (mx - mn) * 5) + 1, 5) END AS INTEGER) AS class
FROM r
"""

LISTING_TOP_REVIEWS_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM listings)
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC, id_listing_anon) AS INTEGER) AS rank,
       id_listing_anon, total_reviews, room_type
FROM l WHERE total_reviews IS NOT NULL
ORDER BY total_reviews DESC, id_listing_anon LIMIT 10
"""

INQUIRY_TABLE_PROFILE_SQL = r"""
SELECT "column", type, CAST(non_null AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'id_guest_anon' AS "column", 'string' AS type, count(id_guest_anon) AS non_null, count(*) AS rows FROM inquiries
  UNION ALL SELECT 'id_listing_anon', 'string', count(id_listing_anon), count(*) FROM inquiries
  UNION ALL SELECT 'ts_interaction_first', 'timestamp_ntz', count(ts_interaction_first), count(*) FROM inquiries
  UNION ALL SELECT 'ts_reply_at_first', 'timestamp_ntz', count(ts_reply_at_first), count(*) FROM inquiries
  UNION ALL SELECT 'ts_accepted_at_first', 'timestamp_ntz', count(ts_accepted_at_first), count(*) FROM inquiries
  UNION ALL SELECT 'ts_booking_at', 'timestamp_ntz', count(ts_booking_at), count(*) FROM inquiries
  UNION ALL SELECT 'ds_checkin_first', 'date', count(ds_checkin_first), count(*) FROM inquiries
  UNION ALL SELECT 'ds_checkout_first', 'date', count(ds_checkout_first), count(*) FROM inquiries
  UNION ALL SELECT 'm_guests', 'double', count(m_guests), count(*) FROM inquiries
  UNION ALL SELECT 'm_interactions', 'bigint', count(m_interactions), count(*) FROM inquiries
  UNION ALL SELECT 'm_first_message_length_in_characters', 'double',
                   count(m_first_message_length_in_characters), count(*) FROM inquiries
  UNION ALL SELECT 'contact_channel_first', 'string', count(contact_channel_first), count(*) FROM inquiries
  UNION ALL SELECT 'guest_user_stage_first', 'string', count(guest_user_stage_first), count(*) FROM inquiries)
"""

INQUIRY_DATE_HISTOGRAM_SQL = r"""
WITH t AS (SELECT epoch_us(ts_interaction_first) AS t FROM inquiries WHERE ts_interaction_first IS NOT NULL),
b AS (SELECT min(t) AS lo, max(t) AS hi, greatest(max(t) - min(t), 1) AS span FROM t),
c AS (SELECT CAST(least(floor((t.t - b.lo) * 180 / b.span) + 1, 180) AS INTEGER) AS bin, count(*) AS n
      FROM t, b GROUP BY 1),
g AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(180))
SELECT g.bin,
       make_timestamp(CAST(b.lo + floor((g.bin - 1) * (b.span / 180.0)) AS BIGINT)) AS bin_start,
       make_timestamp(CASE WHEN g.bin = 180 THEN b.hi ELSE CAST(b.lo + floor(g.bin * (b.span / 180.0)) AS BIGINT) END) AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin
"""

HOST_REPLY_TIME_PROFILE_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r""",
r AS (SELECT *, (epoch_us(ts_reply_at_first) - epoch_us(ts_interaction_first)) / 60000000.0 AS m FROM c)
SELECT contact_channel_first, guest_user_stage_first,
       CAST(count(*) AS BIGINT) AS n_inquiries,
       CAST(count(*) FILTER (WHERE host_responded) AS BIGINT) AS n_replied,
       quantile_cont(m, 0.25) AS q25_minutes, quantile_cont(m, 0.5) AS median_minutes,
       quantile_cont(m, 0.75) AS q75_minutes, quantile_cont(m, 0.9) AS q90_minutes,
       CAST(count(*) FILTER (WHERE host_responded AND booked) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE host_responded), 0) AS book_share_replied,
       CAST(count(*) FILTER (WHERE NOT host_responded AND booked) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE NOT host_responded), 0) AS book_share_unreplied
FROM r GROUP BY contact_channel_first, guest_user_stage_first
"""

LISTING_CONVERSION_BY_REVIEW_BAND_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r""",
b AS (SELECT *, CASE WHEN total_reviews <= 0 THEN '0' WHEN total_reviews <= 5 THEN '1-5'
                     WHEN total_reviews <= 20 THEN '6-20'
                     WHEN total_reviews IS NOT NULL THEN 'over 20' END AS review_band FROM c)
SELECT review_band, CAST(count(DISTINCT id_listing_anon) AS BIGINT) AS n_listings,
       CAST(count(*) AS BIGINT) AS n_inquiries,
       CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS n_booked,
       CAST(count(*) FILTER (WHERE booked) AS DOUBLE) / count(*) AS booking_share
FROM b GROUP BY review_band
"""

NEIGHBORHOOD_NIGHT_DEMAND_SQL = "WITH " + CLEANED_INQUIRIES_CTE + r""",
n AS (SELECT listing_neighborhood, booked,
             unnest(generate_series(CAST(checkin_dt AS TIMESTAMP), CAST(checkout_dt - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS night
      FROM c WHERE los > 0 AND listing_neighborhood IS NOT NULL),
s AS (SELECT listing_neighborhood, count(DISTINCT id_listing_anon) AS n_listings FROM listings GROUP BY 1)
SELECT listing_neighborhood, CAST(night AS DATE) AS night, count(*) AS n_requested,
       count(*) FILTER (WHERE booked) AS n_booked, any_value(n_listings) AS n_listings
FROM n JOIN s USING (listing_neighborhood) GROUP BY 1, 2
"""
