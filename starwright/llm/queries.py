"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from starwright.llm.embedding_dedup import find_similar_vectors
from starwright.llm.exact_dedup import find_exact_copies
from starwright.llm.extraction import extract_texts, learn_wrappers
from starwright.llm.language import identify_languages, train_language_model
from starwright.llm.mixing import plan_mixture
from starwright.llm.near_dedup import SimilarityConfig, find_near_duplicates
from starwright.llm.packing import chunk_documents, pack_chunks
from starwright.llm.token_files import read_token_files, write_token_files
from starwright.llm.tokenizing import Vocabulary
from starwright.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from starwright.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from starwright.sources.scratch import create_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"

# End-of-document token ids for stored token files and packed sequences, respectively.
STORED_END_ID, PACKED_END_ID = 2, 1

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A third is ``held_out`` from training for evaluation."""
    documents = read_table(spark, corpus_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one to keep among its exact duplicates, ignoring whitespace."""
    duplicates = find_exact_copies(read_table(spark, corpus_dir, "documents"))
    return duplicates.withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM squeezed
"""


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the article text from each page, removing the site's template boilerplate."""
    pages = read_table(spark, corpus_dir, "pages")
    texts = extract_texts(pages, learn_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def stored_token_ids(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files, read them back, and return each document's checksum."""
    output_dir = output_dir or f"{create_scratch_folder(spark)}/tokens"
    vocabulary = Vocabulary.named(VOCABULARY_FILE, STORED_END_ID, tokenizer_dir)
    write_token_files(
        read_table(spark, corpus_dir, "documents"), vocabulary, output_dir
    )
    return _with_checksum(read_token_files(spark, output_dir))


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into as few training sequences as possible, splitting only oversized ones."""
    return packing_layout(read_table(spark, corpus_dir, "documents"))


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token ids."""
    vocabulary = Vocabulary.named(VOCABULARY_FILE, PACKED_END_ID, tokenizer_dir)
    return pack_chunks(_with_checksum(chunk_documents(documents, vocabulary)))


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster vectors within each label that are linked by a cosine similarity of at least 0.98."""
    return find_similar_vectors(
        read_table(spark, corpus_dir, "embeddings"), cosine=0.98
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan a corpus-sized training stream with a more balanced mix of sources."""
    return plan_mixture(read_table(spark, corpus_dir, "documents"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages matching no rule are allowed."""
    rules = pa.table(list(zip(*URL_RULES, strict=True)), ["host", "path", "verdict"])
    return apply_url_rules(
        read_table(spark, corpus_dir, "pages"), spark.createDataFrame(rules)
    )


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth is ``held_out`` from training for evaluation."""
    documents = read_table(spark, corpus_dir, "documents")
    return score_toxicity(documents, toxicity_model(spark, corpus_dir)).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out fold."""
    training_labels = read_table(spark, corpus_dir, "labels").filter(
        _assign_fold(5) != 0
    )
    return train_toxicity_model(
        read_table(spark, corpus_dir, "documents"), training_labels
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
