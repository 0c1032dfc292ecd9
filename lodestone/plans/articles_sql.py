"""Reference SQL (DuckDB dialect) for the article term statistics and naive Bayes."""

TERM_COUNTS_CTE = r"""
tok AS (SELECT article_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
        FROM articles WHERE text IS NOT NULL),
tc AS (SELECT article_id, term, count(*) AS n FROM tok GROUP BY article_id, term)
"""

ARTICLE_TERM_COUNTS_SQL = "WITH " + TERM_COUNTS_CTE + \
    " SELECT article_id, term, CAST(n AS BIGINT) AS n FROM tc"

ARTICLE_TFIDF_SQL = "WITH " + TERM_COUNTS_CTE + r""",
nd AS (SELECT count(*) AS nd FROM articles WHERE text IS NOT NULL),
df AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
raw AS (SELECT tc.article_id, tc.term, tc.n * (ln((1 + nd.nd) / (1 + df.df)) + 1) AS raw
        FROM tc JOIN df USING (term), nd)
SELECT article_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY article_id)) AS weight FROM raw
"""

ARTICLE_NAIVE_BAYES_SQL = "WITH " + TERM_COUNTS_CTE + r""",
lab AS (SELECT article_id, category, article_id % 4 = 0 AS is_test FROM articles
        WHERE category IS NOT NULL),
train_tc AS (SELECT tc.*, lab.category FROM tc JOIN lab USING (article_id) WHERE NOT lab.is_test),
test_tc AS (SELECT tc.* FROM tc JOIN lab USING (article_id) WHERE lab.is_test),
vocab AS (SELECT DISTINCT term FROM train_tc),
v AS (SELECT count(*) AS v FROM vocab),
pri AS (SELECT category, ln(count(*) / sum(count(*)) OVER ()) AS lp FROM lab WHERE NOT is_test
        GROUP BY category),
ct AS (SELECT category, term, sum(n) AS ct FROM train_tc GROUP BY category, term),
tot AS (SELECT category, sum(n) AS tot FROM train_tc GROUP BY category),
logp AS (SELECT pri.category, vocab.term,
                ln((coalesce(ct.ct, 0) + 1) / (coalesce(tot.tot, 0) + v.v)) AS lpt
         FROM pri CROSS JOIN vocab CROSS JOIN v
         LEFT JOIN ct ON ct.category = pri.category AND ct.term = vocab.term
         LEFT JOIN tot ON tot.category = pri.category),
sc AS (SELECT t.article_id, l.category, sum(t.n * l.lpt) AS s FROM test_tc t JOIN logp l USING (term)
       GROUP BY t.article_id, l.category),
cand AS (SELECT lab.article_id, lab.category AS actual, pri.category,
                pri.lp + coalesce(sc.s, 0) AS score
         FROM lab CROSS JOIN pri
         LEFT JOIN sc ON sc.article_id = lab.article_id AND sc.category = pri.category
         WHERE lab.is_test)
SELECT article_id, actual, category AS predicted FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, category) AS r FROM cand)
WHERE r = 1
"""
