"""Tests for rule boundary cases, the quality gate, quarantining and volume anomaly detection."""

from collections import Counter
from datetime import date, timedelta

import pytest

from starwright.plans.silver import clean_sales
from starwright.quality import rules
from starwright.quality.checks import Check, QualityError, enforce, build_check_report
from starwright.quality.deliveries import daily_volumes, flag_volume_anomalies
from starwright.quality.gate import try_guarded_load
from starwright.quality.quarantine import ACCEPTED, QUARANTINE, quarantine_lines
from starwright.sources.lake import SILVER
from starwright.sources.tables import SourceTables
from tests.shop import BASE_TIMESTAMP, build_valid_tables, line, product
from tests.support import bag, create_df, write_sources

DATES = [date(2024, 1, day) for day in range(1, 6)]

# Each case is (rule, schema, valid rows, invalid rows with exactly one violation each).
BOUNDARY_CASES = [
    (
        rules.Trimmed(["a"]),
        "a string",
        [(None,), ("",), ("a b",), ("\ta",), ("a\xa0",)],
        [(" a",), ("a ",), (" ",)],
    ),
    (
        rules.NumberWithin("a", 0, 100),
        "a int",
        [(0,), (100,)],
        [(-1,), (101,), (None,)],
    ),
    (
        rules.DatesWithin(["a"], DATES[1], DATES[3]),
        "a date",
        [(DATES[1],), (DATES[3],), (None,)],
        [(DATES[0],), (DATES[4],)],
    ),
    (
        rules.NotBefore("a", ["b"]),
        "a date, b date",
        [(DATES[1], DATES[1]), (None, DATES[0]), (DATES[0], None)],
        [(DATES[1], DATES[0])],
    ),
    (
        rules.AmountIsProduct("a", "b", "c"),
        "a int, b int, c int",
        [(6, 2, 3), (2**31 - 1, 1, 2**31 - 1)],
        [(7, 2, 3), (0, 0, 3), (6, -2, -3), (None, 2, 3), (65536, 65537, 65536)],
    ),
]


@pytest.mark.parametrize(
    "rule, schema, sound, broken",
    BOUNDARY_CASES,
    ids=[type(case[0]).__name__ for case in BOUNDARY_CASES],
)
def test_rule_lists_counts_and_flags_violations_consistently(
    spark, rule, schema, sound, broken
):
    df = create_df(spark, schema, sound + broken)
    assert bag(rule.violations(df, {}).select(df.columns)) == Counter(broken)
    assert bag(df.filter(~rule.broken())) == Counter(sound)
    assert df.agg(rule.times_broken()).first()[0] == len(broken)


@pytest.mark.parametrize(
    "required, listed", [(False, [("1", 2)]), (True, [("1", 2), (None, 1)])]
)
def test_single_null_key_violates_unique_rule_only_when_required(
    spark, required, listed
):
    df = create_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    assert bag(rules.Unique("id", required).violations(df, {})) == Counter(listed)


def test_checks_pass_on_empty_table(spark):
    checks = [Check(1, "t", rules.Unique("a")), Check(2, "t", rules.Trimmed(["a"]))]
    result = build_check_report(checks, {"t": create_df(spark, "a string", [])})
    assert bag(result) == Counter([(1, "t", 0, True), (2, "t", 0, True)])


def test_enforce_stops_at_first_failed_check(spark):
    checks = [
        Check(1, "t", rules.Trimmed(["a"])),
        Check(2, "not there", rules.Unique("a")),
    ]
    with pytest.raises(QualityError, match="check 1 on t has 2 violations"):
        enforce(checks, {"t": create_df(spark, "a string", [(" x",), ("y ",)])})


def test_quality_gate_loads_valid_tables(spark, tmp_path, lake):
    sources = SourceTables(
        spark, write_sources(tmp_path / "sources", build_valid_tables())
    )
    assert bag(try_guarded_load(sources, lake).select("status")) == {("passed",): 19}
    assert lake.read(SILVER, "sales").count() == 3


def test_quality_gate_aborts_load_and_reports_failed_check(spark, tmp_path, lake):
    tables = build_valid_tables() | {"crm_prd_info": [product(cost=-1)]}
    sources = SourceTables(spark, write_sources(tmp_path / "sources", tables))
    report = (
        try_guarded_load(sources, lake)
        .orderBy("check_no")
        .select("status", "violations")
    )
    expected = [("passed", 0)] * 4 + [("failed", 1)] + [("skipped", None)] * 14
    assert list(map(tuple, report.collect())) == expected
    assert not lake.has(SILVER, "sales")


def test_every_line_is_accepted_or_quarantined_unmodified(spark, awkward_sources, lake):
    sources = SourceTables(spark, awkward_sources)
    lines_df = clean_sales(sources["crm_sales_details"])
    quarantine_lines(lines_df, sources, lake)
    accepted_df = lake.read(SILVER, ACCEPTED)
    rejected_df = lake.read(SILVER, QUARANTINE)
    assert bag(accepted_df.union(rejected_df).drop("reasons")) == bag(lines_df)
    assert set(bag(accepted_df.select("reasons"))) == {("",)}
    assert rejected_df.filter("reasons = ''").isEmpty()


def test_volume_check_uses_weekday_baseline_and_keeps_flagging_long_outage(spark):
    rows_per_day = [20, 20, 20, 20, 20, 2, 2] + [20, 9, 41, 0, 40, 0, 2] + [0] * 70
    days = (
        BASE_TIMESTAMP + timedelta(n)
        for n, count in enumerate(rows_per_day)
        for _ in range(count)
    )
    arrivals_df = create_df(spark, "arrived_at timestamp_ntz", [(day,) for day in days])
    volumes_df = daily_volumes(
        {"t": arrivals_df}, run_date=BASE_TIMESTAMP.date() + timedelta(83)
    )
    result = flag_volume_anomalies(
        volumes_df, weeks=4, tolerance=2.0, fewest_rows=10
    ).orderBy("arrival_date")
    assert [row.row_count for row in result.collect()] == rows_per_day
    second_week = ["ok", "low", "high", "missing", "ok", "unjudged", "unjudged"]
    outage = (["missing"] * 5 + ["unjudged"] * 2) * 10
    assert [row.status for row in result.collect()] == [
        "unjudged"
    ] * 7 + second_week + outage


def test_line_can_be_quarantined_for_multiple_reasons(spark, tmp_path, lake):
    invalid_line = line(product="XX", customer=None, ordered=18991231, quantity=0)
    tables = build_valid_tables() | {"crm_sales_details": [invalid_line]}
    sources = SourceTables(spark, write_sources(tmp_path / "sources", tables))
    outputs = quarantine_lines(clean_sales(sources["crm_sales_details"]), sources, lake)
    assert outputs[QUARANTINE].first().reasons == "date_range,measures,customer,product"
