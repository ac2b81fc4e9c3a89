"""Each file is parsed once: a parse-based job's plan holds one Python step.

A row filter on the parse output (written, or inferred by Spark from an
explode) can be pushed below the repartition that spreads the parse, and
Spark then evaluates the parse a second time there."""

import os

import pytest

from codetally.operators import file_metrics as M
from codetally.plans import batch, reports

LAZY_JOBS = [
    "import_refs", "from_import_refs", "function_defs", "variable_defs", "loop_heights",
    "comprehension_loops", "external_imports", "line_shingles",
    "file_code_lines", "file_libraries", "loop_height_histogram", "library_repo_counts",
    "corpus_totals", "repo_lines", "repo_zero_fill", "repo_file_outcomes",
    "file_parse_failures", "syntax_nodes", "reached_nodes",
]


def _python_steps(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("ArrowEvalPython")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_one_python_step(spark, data_dir, name):
    df = getattr(batch, name)(spark, os.path.join(data_dir, "sf0.001"))
    assert _python_steps(df) == 1


def test_file_stats_parse_once(spark, data_dir):
    df = reports.compute_file_stats(spark, os.path.join(data_dir, "sf0.001"))
    assert _python_steps(df) == 1


@pytest.mark.parametrize("step", [M.file_code])
def test_written_steps_parse_once(spark, data_dir, step):
    assert _python_steps(step(reports.parsed_files(spark, os.path.join(data_dir, "sf0.001")))) == 1


def test_jobs_over_written_steps_do_not_parse(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("repo_duplicate_blocks", "function_clones", "repo_shared_code"):
        assert _python_steps(getattr(batch, name)(spark, folder)) == 0
