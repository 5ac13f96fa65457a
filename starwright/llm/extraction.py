"""Learn each host's wrappers from all of its pages, and use them to extract the main text.

Each host has one wrapper unless it would exceed the size limit. In that case the host is split:
its pages are grouped by template, and each group gets its own wrapper for extraction.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    lit,
    nullif,
    pmod,
    substring_index,
    xxhash64,
)

from starwright.llm.main_text import extract_main_text
from starwright.llm.markup import parse_page
from starwright.llm.tasks import Batches, map_batches, text_or_empty, split_text_batches
from starwright.llm.templates import TemplateSignatures
from starwright.llm.url_filter import extract_host
from starwright.llm.wrappers import Wrapper
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize

# A host is split if a single wrapper for all of its pages would exceed this many terms.
MAX_TERMS = 1000

# With fewer pages, a template's constant text can't be detected, so a broader template is used.
_MIN_GROUP_PAGES = 4

# A template's pages are hashed into groups of one to two times this size. Otherwise, varied
# articles would make wrapper size and alignment time grow with the page count.
_GROUP_PAGES = 50

# A task flushes at this many wrappers, or this many input characters if there is no term limit.
_GROUPS_IN_MEMORY = 2000
_CHARS_IN_MEMORY = 8 << 20

_SALT_BUCKETS = 256
_WRAPPER_SCHEMA = "key string, wrapper string"


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``host``, ``key`` and a JSON ``wrapper`` for each group of pages (``url``, ``html``).

    The key is the host, or ``host/signature/number`` if the host is split. Pages are not sampled.
    """
    host_pages = _select_with_host(pages, "url").filter(
        (col("host") != "") & (col("html") != "")
    )
    wrappers = _learn_group_wrappers(
        host_pages.select(col("host").alias("key"), "html"), MAX_TERMS
    )
    oversized = wrappers.filter(col("wrapper").isNull())
    if oversized.isEmpty():
        return wrappers
    templated_pages = materialize(
        _with_templates(_join_split_hosts(host_pages, oversized).filter("split"))
    )
    occurrences = templated_pages.select(explode("templates").alias("template"))
    is_common = (col("count") >= _MIN_GROUP_PAGES) | col("template").endswith("/")
    num_groups = greatest(floor(col("count") / _GROUP_PAGES), lit(1)).alias("groups")
    templates = (
        occurrences.groupBy("template")
        .count()
        .filter(is_common)
        .select("template", num_groups)
    )
    grouped_pages = _with_group_keys(templated_pages, templates).select(
        explode("keys").alias("key"), "html"
    )
    return materialize(
        wrappers.filter(col("wrapper").isNotNull()).union(
            _learn_group_wrappers(grouped_pages)
        )
    )


def extract_texts(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` per page (``page_id``, ``url``, ``html``).

    Each page is aligned with its group's wrapper, which is extended to cover any new structure. A
    page is processed on its own if its URL is null or has no host, or the host has no wrapper. The
    text is empty if the HTML is null or contains only boilerplate.
    """

    def extract(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, "html"):
            parse_wrapper = lru_cache(_GROUPS_IN_MEMORY)(Wrapper.from_json)
            pairs = zip(
                batch["html"].to_pylist(), batch["wrapper"].to_pylist(), strict=True
            )
            texts = pa.array(
                extract_main_text(html, serialized and parse_wrapper(serialized))
                for html, serialized in pairs
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    host_pages = _select_with_host(pages, col("page_id").cast("bigint"), "url")
    keyed_pages = _with_wrapper_key(host_pages, wrappers).select(
        "page_id", "url", "html", "key"
    )
    schema = "page_id bigint, url string, text string"
    return map_batches(
        lookup_join(keyed_pages, wrappers.select("key", "wrapper"), "key"),
        extract,
        schema,
    )


def _select_with_host(pages: DataFrame, *columns: Column | str) -> DataFrame:
    return pages.select(
        *columns, extract_host("url").alias("host"), text_or_empty("html")
    )


def _with_wrapper_key(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add each page's wrapper ``key``, using its most specific template if the host is split."""
    split_wrappers = wrappers.filter(col("key") != col("host"))
    if split_wrappers.isEmpty():
        return pages.withColumn("key", col("host"))
    group_index = substring_index("key", "/", -1).cast("bigint")
    by_template = split_wrappers.groupBy(
        substring_index("key", "/", 2).alias("template")
    )
    templates = by_template.agg((F.max(group_index) + 1).alias("groups"))
    flagged_pages = _join_split_hosts(pages, split_wrappers)
    split_pages = _with_group_keys(
        _with_templates(flagged_pages.filter("split")), templates
    )
    unsplit_pages = flagged_pages.filter("split IS NULL").select(
        *pages.columns, col("host").alias("key")
    )
    return unsplit_pages.union(split_pages.select(*pages.columns, get("keys", 0)))


def _join_split_hosts(pages: DataFrame, split_hosts: DataFrame) -> DataFrame:
    host_flags = split_hosts.select("host", lit(True).alias("split")).distinct()
    return lookup_join(pages, materialize(host_flags), "host")


def _with_templates(pages: DataFrame) -> DataFrame:
    """Add each page's ``templates``, as ``host/signature``, from most to least specific."""

    def add_templates(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, "html"):
            pairs = zip(
                batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
            )
            templates = [
                [
                    f"{host}/{signature}"
                    for signature in TemplateSignatures.of_page(parse_page(html)[0])
                ]
                for host, html in pairs
            ]
            yield batch.append_column("templates", pa.array(templates))

    schema = pages.withColumn("templates", lit(None).cast("array<string>")).schema
    return map_batches(pages, add_templates, schema.simpleString())


def _with_group_keys(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a page's group ``keys``: one for each of its templates that has a ``groups`` count."""
    group_counts = materialize(templates)
    page_hash = xxhash64("url", "html")
    df = pages.withColumn("keys", array().cast("array<string>"))
    key = concat("template", lit("/"), pmod(page_hash, col("groups")).cast("string"))
    for level in range(len(TemplateSignatures._fields)):
        df = lookup_join(
            df.withColumn("template", col("templates")[level]), group_counts, "template"
        )
        df = df.withColumn("keys", array_append("keys", key)).drop("template", "groups")
    return df.withColumn("keys", array_compact("keys"))


def _learn_group_wrappers(
    keyed_pages: DataFrame, max_terms: int | None = None
) -> DataFrame:
    """Learn one wrapper per ``key``. The wrapper is null if it would exceed ``max_terms``.

    Each task aligns its own pages by key, so only partial wrappers are shuffled. They are merged in
    two stages, the first salted, so that those of a very large host don't all land in one task.
    """
    wrappers = map_batches(
        keyed_pages,
        _make_wrapper_merger("html", _build_page_wrapper, max_terms),
        _WRAPPER_SCHEMA,
    )
    merge = _make_wrapper_merger("wrapper", Wrapper.from_json, max_terms)
    for num_salts in (_SALT_BUCKETS, 1):
        repartitioned = wrappers.repartition(
            "key", pmod(xxhash64("wrapper"), num_salts)
        )
        wrappers = map_batches(
            repartitioned.sortWithinPartitions("key", "wrapper"), merge, _WRAPPER_SCHEMA
        )
    host = substring_index("key", "/", 1)
    wrapper = nullif("wrapper", lit(""))
    return materialize(
        wrappers.select(host.alias("host"), "key", wrapper.alias("wrapper"))
    )


def _build_page_wrapper(html: str) -> Wrapper:
    return Wrapper.of_page(parse_page(html)[0])


def _make_wrapper_merger(
    column: str, to_wrapper: Callable[[str], Wrapper], max_terms: int | None
) -> Callable[[Batches], Batches]:
    """Build a function that merges wrappers by key. Sorted input yields one wrapper per key.

    An empty string marks a wrapper that exceeds ``max_terms``, and propagates through later merges.
    """

    def merge(batches: Batches) -> Batches:
        wrappers: dict[str, Wrapper | None] = {}
        num_chars = 0
        for batch in split_text_batches(batches, column):
            keys = batch["key"].to_pylist()
            sources = batch[column].to_pylist()
            for key, source in zip(keys, sources, strict=True):
                is_full = (
                    len(wrappers) == _GROUPS_IN_MEMORY or num_chars > _CHARS_IN_MEMORY
                )
                if is_full and key not in wrappers:
                    yield from _flush_wrappers(wrappers)
                    num_chars = 0
                if not source or (key in wrappers and wrappers[key] is None):
                    wrappers[key] = None
                    continue
                wrapper = to_wrapper(source)
                wrappers[key] = (
                    wrappers[key].merged(wrapper) if key in wrappers else wrapper
                )
                if max_terms is None:
                    num_chars += len(source)
                elif sum(1 for _ in wrappers[key].root.walk()) > max_terms:
                    wrappers[key] = None
        yield from _flush_wrappers(wrappers)

    return merge


def _flush_wrappers(wrappers: dict[str, Wrapper | None]) -> Batches:
    if wrappers:
        serialized = [
            wrapper.to_json() if wrapper else "" for wrapper in wrappers.values()
        ]
        yield pa.record_batch({"key": list(wrappers), "wrapper": serialized})
        wrappers.clear()
