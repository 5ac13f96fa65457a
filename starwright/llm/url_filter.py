"""Allow or block pages using URL rules, without joining the pages to the rules.

A URL can match only a few rule keys, each a host suffix followed by a path prefix. The candidate
keys of all pages form the universe for a Bloom filter cascade of the rules. A second cascade,
built over the rules alone, distinguishes block rules from allow rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from starwright.llm.bloom import MAX_CASCADE_BYTES, build_cascade
from starwright.llm.tasks import Batches, map_batches, text_or_empty
from starwright.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return _lower_ascii(regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the URL's. The longest matching rule applies, with ties broken by the longer host. If
    none matches, ``rule`` is null and the verdict is ``default``. Host matching ignores ASCII case.

    A URL that is null or lacks ``://`` has an empty host and path. A rule with a null path matches
    every path, one without a host or verdict is ignored, and one with conflicting verdicts blocks.
    """
    keyed_rules = materialize(_build_keyed_rules(rules))
    size_aggs = [collect_set(length("path")), F.max(size(split("host", r"\.")))]
    path_lengths, max_labels = keyed_rules.agg(*size_aggs).first()
    urls = pages.select(
        col("page_id").cast("bigint"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    keyed_urls = urls.withColumn(
        "keys", _candidate_rule_keys(sorted(path_lengths), max_labels or 1)
    )

    rule_keys = keyed_rules.select("key")
    block_keys = keyed_rules.filter("blocks").select("key")
    rule_cascade = build_cascade(
        rule_keys, keyed_urls.select(explode("keys")), max_bytes
    )
    block_cascade = build_cascade(block_keys, rule_keys, max_bytes)
    cascades = pages.sparkSession.sparkContext.broadcast((rule_cascade, block_cascade))

    def evaluate_rules(batches: Batches) -> Batches:
        is_rule, is_block_rule = (cascade.contains for cascade in cascades.value)
        for batch in batches:
            match_indices = np.flatnonzero(is_rule(batch["keys"].flatten()))
            row_indices = pc.list_parent_indices(batch["keys"]).to_numpy()[
                match_indices
            ]
            matched_rows, first_matches = np.unique(row_indices, return_index=True)
            best_rules = batch["keys"].flatten().take(match_indices[first_matches])
            rule_indices = pc.index_in(np.arange(len(batch)), pa.array(matched_rows))
            verdicts = pc.if_else(is_block_rule(best_rules), BLOCK, ALLOW).take(
                rule_indices
            )
            result = batch.drop_columns("keys").append_column(
                "rule", best_rules.take(rule_indices)
            )
            yield result.append_column("verdict", verdicts.fill_null(default))

    schema = "page_id bigint, host string, path string, rule string, verdict string"
    return map_batches(keyed_urls, evaluate_rules, schema)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _build_keyed_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, keyed by host plus path. The path starts at the key's first slash."""
    normalized = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        (col("verdict") == BLOCK).alias("blocks"),
    )
    valid_rules = normalized.filter(
        col("host").rlike(r"^[^/]+\z") & col("path").rlike(r"^(/|\z)")
    )
    return valid_rules.withColumn("key", concat("host", "path"))


def _candidate_rule_keys(path_lengths: list[int], max_labels: int) -> Column:
    """Build a URL's candidate keys for the given rule sizes, highest precedence first."""
    labels = split("host", r"\.")
    host_suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_labels))),
        lambda count: array_join(F.slice(labels, -count, count), "."),
    )
    prefix_lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length("path")
    )

    def build_ranked_keys(host_suffix: Column) -> Column:
        def build_ranked_key(prefix_length: Column) -> Column:
            key = concat(host_suffix, left("path", prefix_length))
            return struct(-length(key), prefix_length, key.alias("key"))

        return transform(prefix_lengths, build_ranked_key)

    return sort_array(flatten(transform(host_suffixes, build_ranked_keys)))["key"]
