"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def named_struct(**fields: Any) -> Column:
    """Build a struct from named fields, treating non-column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row each, with their fields as columns."""
    return inline(array(*structs))


def aggregate_to_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Return one row per ``named_struct`` of aggregates, computed in a single scan of ``df``."""
    return df.agg(array(*structs).alias("records")).select(inline("records"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lowercase all column names. Raise ``ValueError`` if the results collide."""
    names = [name.lstrip("\N{BYTE ORDER MARK}").strip().lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"column names collide once normalised: {', '.join(duplicates)}"
        )
    return df.toDF(*names)
