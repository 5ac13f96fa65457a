"""Tests that the documentation stays in sync with the code."""

from pathlib import Path

from starwright.jobs import all_jobs


def test_every_job_is_documented():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in job_docs] == []
