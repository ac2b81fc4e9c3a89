"""Whole jobs over a few files written for the test, with every expected row spelled out."""

import datetime as dt
import glob
import json

import pytest

from codetally.plans import batch

CODE = b"""\
import os, a.b as c
from m import x, y as z
from . import *
async def g(u, v): pass
def f(p, q=1, *r, k=2):
    t, s = 1, 2
    n: int = 3
    n += 1
    for i in p:
        w = [j for j in q if j]
        for k in i:
            pass
        if w:
            for l in w:
                print(l)
    return t
"""
FILES = [  # file_id, repository, path, content
    (1, "r/a", "f.py", CODE), (2, "r/a", "x/one.py ", b"x = 1\r\n"), (3, "r/a", "if.py", b"\n\nif a:\n  b\n"),
    (4, "r/a", "empty.py", b" \n\t\n"), (5, "r/b", "latin.py", b"# \xe9\n"), (6, "r/b", "bad.py", b"x = (\n"),
    (7, "r/b", "comment.py", b"# only\n"), (8, "r/b", "read.me", b"x = 1\n"), (9, "r/c", None, None), (10, "r/d", "os.py", b"import os, a.b\n"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    when = dt.datetime(2026, 3, 2)
    rows = [(i, 1, url, p, p and "file", c, None if p else "timeout", when) for i, url, p, c in FILES]
    spark.createDataFrame(rows + rows[:2], "file_id BIGINT, attempt_id BIGINT, repository_url STRING, path STRING, entry_type STRING, "
                          "content BINARY, fetch_error STRING, fetched_at TIMESTAMP").write.parquet(f"{path}/source_files.parquet")
    urls = [(1, "r/a\r"), (2, " r/c"), (3, ""), (4, "r/a"), (5, "r/new"), (6, "r/b")]
    spark.createDataFrame(urls, "line_id BIGINT, value STRING").write.parquet(f"{path}/repo_urls.parquet")
    modules = [("2.7", "os"), ("3.13", "os"), ("3.13", "x")]
    spark.createDataFrame(modules, "python_version STRING, module STRING").write.parquet(f"{path}/stdlib_modules.parquet")
    return path


A_REPORT = (19, ["*", "a.b", "x", "y"], 2.0, 0.0, 2.0, 2.0)
NO_REPORT = (0, [], 0.0, 0.0, 0.0, 0.0)
REPORTS = [(1, "r/a", *A_REPORT), (2, "r/c", *NO_REPORT), (3, "", *NO_REPORT), (4, "r/a", *A_REPORT), (5, "r/new", *NO_REPORT), (6, "r/b", *NO_REPORT)]
KEYS = ["repository_url", "number of lines", "libraries", "nesting factor", "code duplication", "average parameters", "average variables"]

EXPECTED = {
    "import_refs": ("file_id lineno col ord name", [
        (1, 1, 0, 1, "os"), (1, 1, 0, 2, "a.b"), (10, 1, 0, 1, "os"), (10, 1, 0, 2, "a.b")]),
    "from_import_refs": ("file_id lineno col ord name module level", [
        (1, 2, 0, 1, "x", "m", 0), (1, 2, 0, 2, "y", "m", 0), (1, 3, 0, 1, "*", None, 1)]),
    "external_imports": ("file_id name", [(1, "*"), (1, "a.b"), (1, "x"), (1, "y"), (10, "a.b")]),
    "function_defs": ("file_id lineno col name n_params", [(1, 5, 0, "f", 2)]),
    "variable_defs": ("file_id lineno col kind n_vars", [
        (1, 6, 4, "assign", 2), (1, 7, 4, "annassign", 1), (1, 8, 4, "augassign", 1), (1, 10, 8, "assign", 1), (2, 1, 0, "assign", 1)]),
    # The list comprehension is inside a plain assignment, so the outer loop absorbs only the other two.
    "loop_heights": ("file_id lineno col height absorbed", [(1, 9, 4, 2, [1, 1]), (1, 11, 8, 1, []), (1, 14, 12, 1, [])]),
    "comprehension_loops": ("file_id lineno col ord height", [(1, 10, 19, 1, 1)]),
    "loop_height_histogram": ("file_id height n", [(1, 2, 1)]),
    "file_error_isolation": ("file_id repository_url status", [
        (1, "r/a", "ok"), (2, "r/a", "ok"), (3, "r/a", "ok"), (4, "r/a", "empty"), (5, "r/b", "decode_error"),
        (6, "r/b", "syntax_error"), (7, "r/b", "no_code"), (10, "r/d", "ok")]),
    "repo_zero_fill": ("line_id repository_url n_ok_files fetch_error", [
        (1, "r/a", 3, None), (2, "r/c", 0, "timeout"), (3, "", 0, None), (4, "r/a", 3, None), (5, "r/new", 0, None), (6, "r/b", 0, None)]),
    "repo_file_outcomes": ("repository_url files_not_failed files_found", [("r/a", 4, 4), ("r/b", 0, 3), ("r/c", 0, 0), ("r/d", 1, 1)]),
    "library_repo_counts": ("library n_repositories", [("*", 1), ("a.b", 2), ("x", 1), ("y", 1)]),
    "corpus_totals": (
        "n_urls n_repositories n_fetch_failed n_python_files n_ok n_empty n_no_code n_syntax_error n_decode_error total_lines",
        [(4, 4, 1, 8, 4, 1, 1, 1, 1, 20)]),
    "report_to_json": ("line_id json", [
        (line, json.dumps(dict(zip(KEYS, report, strict=True)), separators=(",", ":"))) for line, *report in REPORTS]),
    "results_json_sink": ("line_id repository_url " + " ".join(k.replace(" ", "_") for k in KEYS[1:]), REPORTS),
}


@pytest.mark.parametrize("name", list(EXPECTED))
def test_rows(spark, folder, name):
    columns, rows = EXPECTED[name]
    got = getattr(batch, name)(spark, folder)
    assert got.columns == columns.split()
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(rows, key=repr)


def test_syntax_nodes(spark, folder):
    """Of ``x = 1``, and of ``if a: b``, whose test is not reached."""
    rows = {i: [] for i in (2, 3)}
    for r in batch.syntax_nodes(spark, folder).where("file_id IN (2, 3)").orderBy("node_id").collect():
        rows[r.file_id].append(tuple(r)[1:])
    assert rows[2] == [
        (0, None, None, "Module", None, None, True), (1, 0, "body", "Assign", 1, 0, True), (2, 1, "targets", "Name", 1, 0, True),
        (3, 2, "ctx", "Store", None, None, True), (4, 1, "value", "Constant", 1, 4, True)]
    assert rows[3] == [
        (0, None, None, "Module", None, None, True), (1, 0, "body", "If", 1, 0, True), (2, 1, "test", "Name", 1, 3, False),
        (3, 2, "ctx", "Load", None, None, False), (4, 1, "body", "Expr", 2, 2, True), (5, 4, "value", "Name", 2, 2, True),
        (6, 5, "ctx", "Load", None, None, True)]
    reached = batch.reached_nodes(spark, folder).where("file_id = 3").collect()
    assert sorted(r.node_id for r in reached) == [0, 1, 4, 5, 6]


def test_rejected_files_are_kept_apart(spark, folder, tmp_path):
    batch.file_error_isolation(spark, folder, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/rejected_files").collect()
    assert sorted((r.file_id, r.status) for r in rejected) == [(4, "empty"), (5, "decode_error"), (6, "syntax_error"), (7, "no_code")]


def test_json_files_are_arrays(spark, folder, tmp_path):
    batch.results_json_sink(spark, folder, n=4, out_dir=str(tmp_path))
    files = [json.load(open(name, encoding="utf-8")) for name in glob.glob(f"{tmp_path}/reports_json/**/part-*", recursive=True)]
    assert all(isinstance(f, list) and len(f) <= 4 for f in files)
    assert sorted(report["repository_url"] for f in files for report in f) == ["", "r/a", "r/a", "r/b", "r/c", "r/new"]
