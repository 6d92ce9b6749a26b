"""Tests for each exact job against its reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

import re
from importlib.resources import files

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from threadlens.cli import discover_jobs
from threadlens.plans import sql

EXACT_JOBS = [
    name for name in discover_jobs() if (files(sql) / f"{name}.sql").is_file()
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = discover_jobs()[name](spark, data_dir)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    cleaned_columns = re.findall(r"clean_text\((\w+)", plan)
    assert len(cleaned_columns) == len(set(cleaned_columns))
    assert_matches_sql(result, sql.statement(name), data_dir)
