"""Clones, shared code and families against plain Python over the same files."""

import ast
import datetime as dt
import itertools
import random
import re

import pytest

from codetally.functions import syntax
from codetally.operators import facts
from codetally.plans import batch

SCHEMA = ("file_id BIGINT, attempt_id BIGINT, repository_url STRING, path STRING, "
          "entry_type STRING, content BINARY, fetch_error STRING, fetched_at TIMESTAMP")


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Make a table folder of invented repositories: ``{url: [text, ...]}``."""

    def make(repositories, copies=()):
        rows, n = [], 0
        for url, texts in repositories.items():
            for text in texts:
                n += 1
                rows.append((n, 1, url, f"f{n}.py", "file", text.encode(), None, dt.datetime(2026, 3, 2)))
            if not texts:
                n += 1
                rows.append((n, 1, url, None, None, None, "timeout", dt.datetime(2026, 3, 2)))
        rows += [rows[i] for i in copies]
        folder = str(tmp_path_factory.mktemp("landed"))
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/source_files.parquet")
        return folder, rows

    return make


def shape(node):
    """Nested tuples of node types; None for an absent list entry."""
    fields = []
    for name, value in ast.iter_fields(node):
        if isinstance(value, ast.AST):
            fields.append((name, shape(value)))
        elif isinstance(value, list) and any(v is None or isinstance(v, ast.AST) for v in value):
            fields.append((name, tuple(v and shape(v) for v in value)))
    return type(node).__name__, tuple(fields)


CLONES = [
    "def f(a, b=1):\n    x = a\n    y = b + 1\n    for i in x:\n        y += i\n    return {**x, 'k': y}\n",
    "class C:\n    def g(self, other=2):\n        p = self\n        q = other + 'z'\n        for k in p:\n            q += k\n        return {**p, 'm': q}\n",
    "def f(a, b=1):\n    x = a\n    y = b - 1\n    for i in x:\n        y += i\n    return {**x, 'k': y}\n",  # another operator
    "def f(a, b=1):\n    x = a\n    y = b + 1\n    for i in x:\n        y += i\n    return {1: x, 'k': y}\n",  # no absent entry
    "@d\ndef f(a, b=1):\n    x = a\n    y = b + 1\n    for i in x:\n        y += i\n    return {**x, 'k': y}\n",  # decorated
    "def outer():\n    def inner(u):\n        try:\n            global g1, g2\n        except E:\n            v = 1\n        return u\n    a = 1\n"
    "def other():\n    def nested(w):\n        try:\n            global g3\n        except F:\n            t = 'x'\n        return w\n    b = 2\n",
    "def three():\n    a = 1\n    b = 2\n    return a\ndef also():\n    a = 1\n    b = 2\n    return a\n",
    "async def f():\n    a = 1\n    b = 2\n    c = 3\n    return a\n" * 2,
    "x = lambda: 0\ndef broken(:\n",
]


def test_function_clones(spark, landed):
    folder, rows = landed({"r/a": CLONES, "r/b": CLONES[:1] + CLONES[5:6], "r/c": CLONES[:1], "r/none": []}, copies=(0, 0, 9))
    groups = {}
    for file_id, url, text in {(r[0], r[2], r[5]) for r in rows if r[5]}:
        try:
            tree = ast.parse(text)
        except SyntaxError:
            continue
        for node in ast.walk(tree):
            inside = [n for n in ast.walk(node) if isinstance(n, ast.stmt)][1:]
            if isinstance(node, ast.FunctionDef) and len(inside) >= 4:
                groups.setdefault((url, shape(node)), []).append((file_id, node.lineno, node.col_offset, node.name))
    expected = sorted(
        (f, line, col, url, name, len(g), *min(g)[:3])
        for (url, _), g in groups.items() if len(g) > 1 for f, line, col, name in g)
    assert sorted(map(tuple, batch.function_clones(spark, folder).collect())) == expected
    assert {r[4] for r in expected} == {"f", "g", "inner", "nested", "outer", "other"}


def test_shapes_of_reached_functions():
    text = ("for a in b:\n    def one(p):\n        x = 1\n        def inner(): return x\nelse:\n    def two(p):\n        x = 1\n"
            "async def three():\n    def four(q, *, r=2):\n        y = {**q}\n    def five(q):\n        y = 'b'\n        def within(): return 3\n"
            "class C:\n    def six(s):\n        t = 5\n        def last(): return s\n")
    found = {f["name"]: f for f in syntax.function_shapes(text)}
    assert {name: f["n_statements"] for name, f in found.items()} == {
        "one": 3, "inner": 1, "four": 1, "five": 3, "within": 1, "six": 3, "last": 1}
    assert found["one"]["shape"] == found["six"]["shape"] != found["five"]["shape"]
    assert found["inner"]["shape"] == found["last"]["shape"] != found["within"]["shape"]


def test_texts_without_functions_are_not_parsed(spark):
    """Made-up cleaned texts: broken, settled before the parse, without a URL, and repeated."""
    function = "def f():\n    return 1"
    cleaned = spark.createDataFrame(
        [(1, "r/a", function, None), (1, "r/a", function, None), (2, None, function, None), (3, "r/a", "undefined = 1", None),
         (4, "r/a", "x = 1", None), (5, "r/a", "def f(", None), (6, "r/a", "", "empty"), (7, "r/a", None, "decode_error")],
        "file_id BIGINT, repository_url STRING, cleaned STRING, pre_status STRING")
    shapes = facts.function_shapes(cleaned)
    assert sorted((r.file_id, r.repository_url, r.lineno, r.name, r.n_statements) for r in shapes.collect()) == [
        (1, "r/a", 1, "f", 1), (1, "r/a", 1, "f", 1), (2, None, 1, "f", 1)]
    assert "Contains(cleaned" in shapes._jdf.queryExecution().optimizedPlan().toString()


def code_blocks(text):
    lines = [re.sub(" ", "", line.strip()) for line in text.splitlines() if line.strip()]
    lines = [line for line in lines if not line.startswith("#")]
    return tuple(lines), {"".join(lines[i:i + 4]) for i in range(len(lines) - 3)}


def made_up_repositories():
    r = random.Random(7)
    fresh = itertools.count()

    def file(n):
        return [f"v{next(fresh)} = {r.randrange(99)}" for _ in range(n)]

    vendored, base = file(30), file(120)
    repositories = {"u/empty": [], "u/short": ["a = 1\n"], "u/short2": ["\n# x\na  =  1\n"], "u/comment": ["# only\n"]}
    for i in range(25):  # forks, more and less alike, with a passage that others share too
        fork = list(base)
        for _ in range(r.choice([0, 0, 1, 5, 12])):
            fork[r.randrange(len(fork))] = f"w{next(fresh)} = 0"
        repositories[f"u/fork{i:02}"] = ["\n".join(fork), "\n".join(vendored)]
    step = file(60)
    for i in range(12):  # a chain: each is near the one before it only
        step = step[10:] + file(10)
        repositories[f"U/chain{i:02}"] = ["\n".join(step)]
    for i in range(20):  # share the vendored file only
        repositories[f"é/own{i:02}"] = ["\n".join(file(r.randint(5, 60))), "\n".join(vendored), "\n\n".join(vendored[:9])]
    repositories["u/contained"] = ["\n".join(base[:30])]
    return repositories


def test_shared_code_and_families(spark, landed):
    repositories = made_up_repositories()
    folder, _ = landed(repositories, copies=(5, 6, 40))
    files = {u: [code_blocks(t)[0] for t in texts if code_blocks(t)[0]] for u, texts in repositories.items()}
    blocks = {u: set().union(*(code_blocks(t)[1] for t in texts)) for u, texts in repositories.items()}

    expected = []
    for u in repositories:
        elsewhere = set().union(*(b for v, b in blocks.items() if v != u))
        other_files = {f for v, fs in files.items() if v != u for f in fs}
        n, shared = len(blocks[u]), len(blocks[u] & elsewhere)
        expected.append((u, n, shared, 100 * shared / n if n else 0.0, len(files[u]), sum(f in other_files for f in files[u])))
    assert sorted(map(tuple, batch.repo_shared_code(spark, folder).collect())) == sorted(expected)

    family = {u: u for u in repositories}
    near = [(a, b) for a, b in itertools.combinations(repositories, 2)
            if blocks[a] and 100 * len(blocks[a] & blocks[b]) >= 50 * max(len(blocks[a]), len(blocks[b]))]
    for _ in repositories:
        for a, b in near:
            family[a] = family[b] = min(family[a], family[b])
    sizes = {f: list(family.values()).count(f) for f in family.values()}
    got = {r.repository_url: tuple(r)[1:] for r in batch.repo_families(spark, folder).collect()}
    assert got == {u: (len(blocks[u]), f, sizes[f]) for u, f in family.items()}
    assert max(sizes.values()) >= 12 and len(sizes) > 10


def test_families_compare_mirrors_once(spark, landed, tmp_path):
    """Made-up mirrors: only one repository of each set of blocks is compared with others."""
    text = "\n".join(f"a{i} = {i}" for i in range(40))
    repositories = {f"m/{i}": [text] for i in range(9)} | {"m/fork": [text + "\nb = 1"], "m/own": ["c = 1\nd = 2\ne = 3\nf = 4"]}
    folder, _ = landed(repositories, copies=(2,))
    got = {r.repository_url: tuple(r)[1:] for r in batch.repo_families(spark, folder, str(tmp_path / "out")).collect()}
    assert got == {u: (37, "m/0", 10) for u in repositories} | {"m/fork": (38, "m/0", 10), "m/own": (1, "m/own", 1)}
    assert spark.read.parquet(str(tmp_path / "out/common_blocks")).count() == 2 * 37
