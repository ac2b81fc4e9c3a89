"""Hand-traced single-file and repository cases through the Spark jobs."""

import datetime as dt

import pytest
from codetally.operators import facts as X
from codetally.operators import file_metrics as M
from codetally.operators import files as P
from codetally.operators import repo_metrics as R

CASES = {
    "C01": b"import os\nimport numpy as np\nfrom collections import OrderedDict\n\n# helper\ndef add(a, b):\n t = a + b\n return t\n",
    "C02": b"import os.path\nimport asyncio\nimport a.b\nfrom requests import get\nfrom flask import json\nfrom . import helpers\nfrom m import *\n",
    "C03": b"for a in x:\n pass\nfor b in x:\n pass\nfor c in x:\n pass\n",
    "C04": b"for a in x:\n for b in a:\n  pass\n",
    "C05": b"for a in x:\n if a:\n  for b in a:\n   pass\n  for c in a:\n   pass\n",
    "C06": b"for a in x:\n with a:\n  for b in a:\n   pass\n",
    "C07": b"for a in x:\n with a:\n  for b in a:\n   for c in b:\n    pass\n   pass\n",
    "C08": b"y = [i for r in x for i in r]\n",
    "C09": b"for a in x:\n y = [i for i in a]\n",
    "C10": b"for a in x:\n f([i for i in a])\n",
    "C11": b"a = b = 0\nc, (d, e) = p\n[f, g] = p\nh: int\na += 1\no.k = 1\n",
    "C12": b"class K:\n @deco\n def m(self, a, *r, k=1, **kw):\n  return lambda z: z\nasync def g(a, b):\n pass\n",
    "C13": b"if (a and\n  b):\n pass\nelse:\n pass\nfor i in x:\n pass\nelse:\n z = 1\n",
    "C14": b"a = 1\nb = 2\nc = 3\nd = 4\n" * 2,
    "C15": b"x = 1\n" * 6,
    "C16": b"print 'hi'\r\n",
    "C17": b"from pprint import pprint\n",
    "C18": b"# note\n",
    "C19": b"\n \t\n",
    "C20": b"x = '\xe9'\n",
    "C21": b"\xef\xbb\xbfx = 1\n",
    "C22": b"ab\nc\nd\ne\na\nbc\nd\ne\n",
}

# status, lines, (funcs, params), vars, (loop sum, loop heights), dup size
EXPECTED = {
    "C01": ("ok", 6, (1, 2), 1, (0, 0), 0),
    "C02": ("ok", 7, (0, 0), 0, (0, 0), 0),
    "C03": ("ok", 6, (0, 0), 0, (3, 1), 0),
    "C04": ("ok", 3, (0, 0), 0, (2, 1), 0),
    "C05": ("ok", 6, (0, 0), 0, (3, 2), 0),
    "C06": ("ok", 4, (0, 0), 0, (2, 1), 0),
    "C07": ("ok", 6, (0, 0), 0, (4, 1), 0),
    "C08": ("ok", 1, (0, 0), 1, (2, 2), 0),
    "C09": ("ok", 2, (0, 0), 1, (2, 1), 0),
    "C10": ("ok", 2, (0, 0), 0, (2, 1), 0),
    "C11": ("ok", 6, (0, 0), 8, (0, 0), 0),
    "C12": ("ok", 5, (1, 2), 0, (0, 0), 0),
    "C13": ("ok", 5, (0, 0), 0, (1, 1), 0),
    "C14": ("ok", 8, (0, 0), 8, (0, 0), 4),
    "C15": ("ok", 6, (0, 0), 6, (0, 0), 8),
    "C16": ("ok", 1, (0, 0), 0, (0, 0), 0),
    "C17": ("syntax_error",),
    "C18": ("no_code",),
    "C19": ("empty",),
    "C20": ("decode_error",),
    "C21": ("syntax_error",),
    "C22": ("ok", 8, (0, 0), 0, (0, 0), 4),
}

# A made-up standard-module list for the test: 'os.path' is listed, as in
# the Python 2.7 index, and 'asyncio' is not.
STDLIB = [("2.7", m) for m in ["os", "os.path", "collections", "json", "sys", "pprint"]] + [
    ("3.13", m) for m in ["os", "collections", "json", "sys", "asyncio", "pprint"]
]

WHEN = dt.datetime(2026, 3, 2)


def _source_files(spark, repos):
    rows, fid = [], 0
    for repo, entries in repos.items():
        for path, content in entries:
            fid += 1
            if path is None:
                rows.append((fid, 1, repo, None, None, None, "fatal: not found", WHEN))
            else:
                rows.append((fid, 1, repo, path, "file", content, None, WHEN))
    schema = ("file_id BIGINT, attempt_id BIGINT, repository_url STRING, path STRING, "
              "entry_type STRING, content BINARY, fetch_error STRING, fetched_at TIMESTAMP")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def case_stats(spark):
    sf = _source_files(spark, {f"case/{k}": [("case.py", v)] for k, v in CASES.items()})
    std = spark.createDataFrame(STDLIB, "python_version STRING, module STRING")
    parsed = X.parse_coded(P.cleaned_files(P.python_files(sf)))
    return {r.repository_url.split("/")[1]: r for r in M.file_stats(parsed, std).collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_single_file_case(case_stats, case):
    row, exp = case_stats[case], EXPECTED[case]
    assert row.status == exp[0]
    if exp[0] != "ok":
        assert row.num_lines is None
        return
    assert row.num_lines == exp[1]
    assert (row.funcs.num_funcs, row.funcs.num_params) == exp[2]
    assert row.num_vars == exp[3]
    assert (row.loop_depth.sum_of_loops, row.loop_depth.number_of_loops) == exp[4]
    assert row.duplicate_code.size == exp[5]


def test_libraries(case_stats):
    assert list(case_stats["C01"].libraries) == ["OrderedDict", "numpy"]
    assert list(case_stats["C02"].libraries) == ["*", "a.b", "asyncio", "get", "helpers"]
    assert case_stats["C15"].duplicate_code.ratio == 1.0
    assert case_stats["C14"].duplicate_code.ratio == 0.5


def _repos(spark):
    return _source_files(spark, {
        "demo": [("a.py", CASES["C01"]), ("b.py", CASES["C03"]), ("c.py", CASES["C05"]),
                 ("d.py", CASES["C14"]), ("e.py", CASES["C19"])],
        "broken": [("a.py", CASES["C14"]), ("b.py", CASES["C17"])],
        "unreachable": [(None, None)],
    })


def test_repository_report_as_coded(spark):
    sf = _repos(spark)
    std = spark.createDataFrame(STDLIB, "python_version STRING, module STRING")
    stats = M.file_stats(X.parse_coded(P.cleaned_files(P.python_files(sf))), std)
    urls = spark.createDataFrame(
        [(1, "demo"), (2, "  demo\t"), (3, ""), (4, "broken"), (5, "unreachable")],
        "line_id BIGINT, value STRING",
    )
    got = {r.line_id: r for r in R.repo_report(urls, stats).collect()}
    assert len(got) == 5
    demo = got[1]
    assert demo.number_of_lines == 26
    assert list(demo.libraries) == ["OrderedDict", "numpy"]
    assert demo.nesting_factor == pytest.approx(2.0)
    assert demo.code_duplication == pytest.approx(0.125)
    assert demo.average_parameters == pytest.approx(2.0)
    assert demo.average_variables == pytest.approx(2.25)
    assert got[2].repository_url == "demo" and got[2].number_of_lines == 26
    assert got[3].repository_url == "" and got[3].number_of_lines == 0
    broken = got[4]
    assert broken.number_of_lines == 8
    assert broken.code_duplication == pytest.approx(0.5)
    assert broken.average_variables == pytest.approx(8.0)
    assert list(got[5].libraries) == [] and got[5].nesting_factor == 0.0
