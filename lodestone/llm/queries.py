"""The corpus jobs over a data folder: each reads whole tables and returns its result as a DataFrame."""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession

from lodestone.llm import (alignment, decontaminate, language, licenses, packing, page_text, pseudonyms, quality,
                           quality_rules, resampling, simhash, token_files, vectors)
from lodestone.llm.tokens import tokenizer_path
from lodestone.session import run_dir
from lodestone.sources.tables import load

log = logging.getLogger(__name__)
PSEUDONYM_KEY = "spark.lodestone.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session's settings; without one a random key is made, which holds for this session only."""
    if not spark.conf.get(PSEUDONYM_KEY, None):
        log.warning("%s is not set: pseudonyms of this session can't be undone or linked with others", PSEUDONYM_KEY)
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 4,096-token training sequences."""
    return packing.pack(load(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more, linked and grouped."""
    return vectors.embedding_links(load(spark, data_dir, "embeddings"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and list, from these, where each document lies."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(load(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    return simhash.simhash_groups(load(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name, with the passage that does."""
    return licenses.find_licenses(load(spark, data_dir, "documents"), licenses.notice_table(spark, licenses.NOTICES))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_page_text(load(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also occurs in the benchmark."""
    return decontaminate.find_contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    return language.identify_language(load(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms."""
    return pseudonyms.pseudonymise(load(spark, data_dir, "documents"), pseudonym_key(spark))


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their wording comes close to the benchmark's."""
    return resampling.resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by the table of quality rules."""
    return quality_rules.judge_texts(load(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in every document."""
    return alignment.align_tokenizers(load(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                      tokenizer_path("piece_bpe_32k.model"))
