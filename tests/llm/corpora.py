"""Small synthetic test corpora and brute-force reference implementations."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    _salt anchor best block cell component_id count digest document epoch features first fold group
    host ids keep_id kept key keys load n n_tokens name node offset path position probability rank
    root row score sequence_id size start weight wrapper
""".split()

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "12 345 !?"]
EDGE_CASE_TEXTS += ["Ünïcödé\u00a0ΟΔΟΣ 漢字 😀", "nul\x00byte\x0bform\x0c"]


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def replace_random_words(words: Sequence[str], num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the space-joined text."""
    rng, edited_words = Random(seed), list(words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(edited_words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose column name collisions."""
    return add_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", list(rows))
    )


def read_corpus_rows(corpus_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{corpus_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def query_corpus(corpus_dir: str, table: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        return conn.sql(query).fetchall()


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    lowercase_text = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    rows: Sequence[tuple[int, str | None]], threshold: str
) -> list[tuple]:
    """Return (ID, shingle count, component ID, keep flag) rows using all-pairs Jaccard similarity."""
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    min_similarity = Fraction(threshold)
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(doc_shingles, 2)
        if (overlap := len(left_set & right_set))
        and overlap >= min_similarity * (len(left_set) + len(right_set) - overlap)
    ]
    component_ids = find_connected_components(
        (doc_id for doc_id, _ in doc_shingles), edges
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]
