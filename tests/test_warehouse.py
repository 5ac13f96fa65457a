"""End-to-end tests for the warehouse load and its CLI."""

import logging
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest

from starwright import cli
from starwright.cli import main
from starwright.jobs import all_jobs
from starwright.plans.catalog import CATALOG
from starwright.plans.generations import StarKeyMismatchError
from starwright.plans.warehouse import LoadSettings, load_warehouse
from starwright.quality.audits import layer_reconciliation
from starwright.quality.checks import QualityError
from starwright.quality.findings import dq_gold_report
from starwright.sources.lake import BRONZE, GOLD, SILVER
from starwright.sources.scratch import materialize
from tests.shop import to_csv_extracts, build_valid_tables, customer, line
from tests.support import bag, get_parquet_mtimes, write_files, write_sources


def extracts(tmp_path, **table_overrides):
    return write_files(
        tmp_path / "extracts", to_csv_extracts(build_valid_tables() | table_overrides)
    )


def test_layers_can_be_reloaded_independently(spark, tmp_path, lake):
    input_dir = extracts(tmp_path)
    full_load_result = bag(load_warehouse(spark, LoadSettings(input_dir, lake.root)))
    per_layer_result = Counter()
    for layer in (BRONZE, SILVER, GOLD):
        other_layer_mtimes = {
            path: mtime
            for path, mtime in get_parquet_mtimes(lake.root).items()
            if f"/lake/{layer}/" not in path
        }
        per_layer_result += bag(
            load_warehouse(spark, LoadSettings(input_dir, lake.root, layers=[layer]))
        )
        assert other_layer_mtimes.items() <= get_parquet_mtimes(lake.root).items()
    assert per_layer_result == full_load_result


def test_audits_detect_corrupted_fact_table(spark, tmp_path, lake):
    load_warehouse(spark, LoadSettings(extracts(tmp_path), lake.root))
    fact_df = lake.read(GOLD, "fact_sales").filter("order_num = 'SO1'")
    lake.replace(
        GOLD,
        "fact_sales",
        materialize(fact_df.withColumn("product_key", -fact_df.product_key)),
    )

    monthly_counts_df = layer_reconciliation(spark, lake.root).select(
        "silver_rows", "gold_rows"
    )
    assert bag(monthly_counts_df) == Counter([(2, 2), (1, 0)])
    failed_checks_df = dq_gold_report(spark, lake.root).filter("NOT passed")
    assert bag(failed_checks_df) == Counter([(24, "fact_sales", 2, False)])


@pytest.mark.parametrize(
    ("star", "job"), [(GOLD, "gold_dim_customers"), (CATALOG, "catalog_fact_sales")]
)
def test_rejects_star_schema_built_from_mismatched_sources(
    spark, tmp_path, lake, star, job
):
    layers = [BRONZE, SILVER, star]
    load_warehouse(spark, LoadSettings(extracts(tmp_path), lake.root, layers=layers))
    tables = build_valid_tables()
    tables["crm_cust_info"].insert(0, customer(0, "C0"))
    all_jobs()[job](spark, write_sources(tmp_path / "changed", tables), lake.root)

    with pytest.raises(StarKeyMismatchError, match="stored dim_customers;"):
        all_jobs()[f"dq_{star}_report"](spark, lake.root)
    assert (
        main(["load", "--lake-dir", lake.root, "--layers", "--star", star, "--publish"])
        == 1
    )


def test_jdbc_jars_and_packages_are_passed_to_spark_session(monkeypatch):
    mock_build_session = Mock()
    monkeypatch.setattr(cli, "build_session", mock_build_session)
    monkeypatch.setattr(cli, "load_warehouse", Mock())
    assert (
        main(["load", "--lake-dir", "lake", "--jars", "db.jar", "--packages", "a:b:1"])
        == 0
    )
    expected_settings = {"spark.jars": "db.jar", "spark.jars.packages": "a:b:1"}
    mock_build_session.assert_called_once_with("starwright", settings=expected_settings)


def test_failed_quality_check_blocks_silver_write(spark, tmp_path, lake):
    input_dir = extracts(tmp_path, crm_sales_details=[line(quantity=-1)])
    with pytest.raises(QualityError, match="check 9 on crm_sales_details"):
        load_warehouse(spark, LoadSettings(input_dir, lake.root, enforce_checks=True))
    assert not lake.has(SILVER, "sales")


def test_cli_runs_jobs_against_loaded_lake(spark, tmp_path, lake, capsys):
    load_args = ["load", "--input-dir", extracts(tmp_path), "--lake-dir", lake.root]
    assert main([*load_args, "--layers", "bronze"]) == 0
    assert main(["resume", "monday", "--lake-dir", lake.root]) == 0
    assert "fact_sales" in capsys.readouterr().out

    def run_job(job):
        output_dir = str(tmp_path / job)
        path_args = [
            "--source-dir",
            lake.root,
            "--lake-dir",
            lake.root,
            "--output",
            output_dir,
        ]
        assert main(["run", job, *path_args]) == 0
        return bag(spark.read.parquet(output_dir))

    expected_rows = [
        (date(2024, 1, 1), 2, 1, 1, 5, 31.0),
        (date(2024, 2, 1), 1, 1, 1, 1, 4.0),
    ]
    assert run_job("report_sales_monthly") == Counter(expected_rows)
    assert lake.has(GOLD, "report_sales_monthly")
    assert run_job("enrich_customer_country") == Counter(
        [(1, None, 0), (2, "Nordia", 1)]
    )


def test_load_command_fails_on_missing_extract(spark, tmp_path, lake, caplog):
    input_dir = write_files(
        tmp_path / "in", to_csv_extracts({"crm_sales_details": [line()]})
    )
    assert main(["load", "--input-dir", input_dir, "--lake-dir", lake.root]) == 1
    assert "no usable extract for crm_cust_info" in caplog.text


def test_job_options_are_listed_and_can_be_set(spark, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "report_product_pairs [min_orders=3]" in capsys.readouterr().out

    command = [
        "run",
        "report_product_pairs",
        "--source-dir",
        write_sources(tmp_path, build_valid_tables()),
    ]
    assert main([*command, "--set", "min_orders=1"]) == 0
    assert "KT-PN-2" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no option colour"):
        main([*command, "--set", "colour=red"])
