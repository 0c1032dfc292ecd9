"""Jobs over the text documents of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators.text import keywords
from lodestone.sources.tables import load

ENGLISH_STOP_WORDS = ["an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
                      "that", "the", "this", "to", "was", "with"]

# Reference SQL (DuckDB dialect) for the keywords.
DOCUMENT_KEYWORDS_SQL = r"""
WITH en AS (SELECT doc_id, text FROM documents WHERE lang = 'en' AND text IS NOT NULL),
words AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM en),
tc AS (SELECT doc_id, term, count(*) AS n FROM words
       WHERE term NOT IN ('an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on',
                          'or', 'that', 'the', 'this', 'to', 'was', 'with')
       GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
raw AS (SELECT doc_id, term, n * (ln((1 + (SELECT count(*) FROM en)) / (1 + df)) + 1) AS raw FROM tc JOIN df USING (term)),
w AS (SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM raw),
r AS (SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 12) DESC, term) AS INTEGER) AS rank,
             term, weight FROM w)
SELECT doc_id, rank, term, weight FROM r WHERE rank <= 10
"""


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most characteristic words of every English document, stop words left out."""
    english = load(spark, data_dir, "documents").where(F.col("lang") == "en")
    return keywords(english, "doc_id", "text", ENGLISH_STOP_WORDS, 10)
