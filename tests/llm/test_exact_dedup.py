"""Test exact deduplication with handwritten cases, reference SQL and several merge tree depths."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when

from starwright.llm.exact_dedup import drop_exact_duplicates, find_exact_copies
from starwright.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.corpora import documents, query_corpus
from tests.support import bag

LONG_TEXT = "long text " * 300_000

# (doc_id, text, expected keep_id, expected group_size)
CASES = [
    (1, "a b", 2, 4),
    (2, "a\t\nb", 2, 4),
    (3, " ab\x0b", 2, 4),
    (None, "a\r\x0cb", 2, 4),
    (4, "A b", 4, 1),
    (5, "a\u00a0b", 5, 1),
    (6, None, 8, 3),
    (7, "", 8, 3),
    (8, " ", 8, 3),
    (9, "twice", 9, 2),
    (9, "twice", 9, 2),
    (10, LONG_TEXT, 10, 2),
    (11, LONG_TEXT.strip(), 10, 2),
    (12, LONG_TEXT + "!", 12, 1),
]


@pytest.mark.parametrize("compare_texts", [False, True])
def test_keeps_longest_text_then_smallest_id(spark, compare_texts):
    docs_df = documents(spark, [case[:2] for case in CASES])
    result_df = find_exact_copies(docs_df, compare_texts=compare_texts)
    assert bag(result_df.drop("digest")) == Counter(
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, _, keep_id, size in CASES
    )
    assert result_df.filter("doc_id = 2").first().digest == sha256(b"ab").hexdigest()


@pytest.mark.parametrize("fan_in", [2, 3, 8])
def test_merges_hot_key_across_partitions_for_any_fan_in(shuffling, fan_in):
    text = when(col("id") % 3 == 0, "hot").otherwise(
        format_string("%03d", col("id") % 300)
    )
    docs_df = (
        shuffling.range(900, numPartitions=11)
        .select(col("id"), text)
        .toDF("doc_id", "text")
    )
    result_df = find_exact_copies(docs_df, fan_in).select(
        "doc_id", "keep_id", "group_size"
    )
    assert bag(result_df) == Counter(
        (i, i % 300, 3) if i % 3 else (i, 0, 300) for i in range(900)
    )


def test_hash_collision_does_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: lit("0" * 64))
    result_df = find_exact_copies(documents(spark, [(1, "ab"), (2, "cd"), (3, "ab")]))
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {1: 1, 2: 2, 3: 1}


def test_dedup_preserves_columns_and_keeps_one_of_identical_rows(either_plan):
    docs_df = documents(either_plan, [case[:2] for case in CASES[:11]])
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, None, 4, 5, 8, 9]
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_sources):
    expected = query_corpus(medium_sources, "documents", EXACT_DUPLICATES_SQL)
    assert bag(exact_duplicates(spark, medium_sources)) == Counter(expected)
