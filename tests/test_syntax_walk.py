"""The parse helper's shortcuts against plain full-tree walks.

``coded_facts`` skips the inside of one-line expressions whose line has no
``for``, and ``documented_facts`` walks statements only.  Both must give
exactly what a walk over every node gives.
"""

import ast
import os

import pyarrow.parquet as pq
import pytest

from codetally.functions import syntax

# Followed fields of the nodes that do not follow all of their children.
FOLLOWED = {
    ast.If: ("body", "orelse"),
    ast.While: ("body", "orelse"),
    ast.For: ("body",),
    ast.FunctionDef: ("body",),
}


def full_walk_lines_and_comprehensions(text):
    """Start lines of all reached nodes and the comprehension clauses, by a
    walk that visits every reached node."""
    lines, comps = set(), []
    stack = [ast.parse(text)]
    while stack:
        node = stack.pop()
        if getattr(node, "lineno", None) is not None:
            lines.add(node.lineno)
        if isinstance(node, (ast.ListComp, ast.SetComp, ast.DictComp, ast.GeneratorExp)):
            comps.extend((g.target.lineno, g.target.col_offset, i) for i, g in enumerate(node.generators, 1))
        fields = FOLLOWED.get(type(node))
        for name, value in ast.iter_fields(node):
            if fields is not None and name not in fields:
                continue
            for v in value if isinstance(value, list) else [value]:
                if isinstance(v, ast.AST):
                    stack.append(v)
    return len(lines), sorted(comps)


def full_walk_documented(tree):
    """Documented facts by an iterative walk over every node, with each
    outermost loop's chain length folded bottom-up."""
    packages, params, n_vars = [], [], 0
    loops = (ast.For, ast.AsyncFor)
    order, outermost = [], []
    stack = [(tree, False)]
    while stack:
        node, in_loop = stack.pop()
        order.append(node)
        if isinstance(node, ast.Import):
            packages.extend(a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom) and not node.level and node.module:
            packages.append(node.module.split(".")[0])
        elif isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
            a = node.args
            params.append(len(a.posonlyargs) + len(a.args) + len(a.kwonlyargs)
                          + (a.vararg is not None) + (a.kwarg is not None))
        elif isinstance(node, (ast.Assign, ast.AnnAssign, ast.AugAssign)):
            n_vars += syntax.assignment_variables(node)
        is_loop = isinstance(node, loops)
        if is_loop and not in_loop:
            outermost.append(node)
        stack.extend((c, in_loop or is_loop) for c in ast.iter_child_nodes(node))
    chain = {}
    for node in reversed(order):
        inner = max((chain[id(c)] for c in ast.iter_child_nodes(node)), default=0)
        chain[id(node)] = inner + 1 if isinstance(node, loops) else inner
    depths = [chain[id(n)] for n in outermost]
    return sorted(packages), sorted(params), n_vars, sorted(depths)


TRICKY = [
    "x = f(a,\n      b)\n",
    "x = (1 +\n     2)\n",
    "y = [i\n     for i in z]\n",
    "y = (\n  [i for i in z]\n)\n",
    "g = lambda q: [w for w in q]\n",
    "s = f'{[c for c in t]}'\n",
    "s = f'''\n{x}\n'''\n",
    "d = {k: v for k, v in\n     items}\n",
    "format(x)\nfor_each = 1\n",
    "x = 1\r\ny = [i for i in z]\r\n",
    "x = 1\ry = (a,\r b)\r",
    "if [i for i in z]:\n    pass\nwhile (a\n       and b):\n    pass\n",
    "for a in [b for b in c]:\n    x = {d for d in a}\nelse:\n    y = (e for e in a)\n",
    "@deco([i for i in z])\ndef f(a=[j for j in k]) -> [m for m in n]:\n    return (\n        1)\n",
    "async def f(a=[j for j in k]):\n    async for x in y:\n        pass\n",
    "class K([b for b in c]):\n    z = [q\n         for q in r]\n",
    "match p:\n    case [x, y]:\n        z = [i for i in x]\n    case _:\n        pass\n",
    "try:\n    pass\nexcept (A,\n        B) as e:\n    for a in b:\n        for c in a:\n            pass\nfinally:\n    x = 1\n",
    "x = '''a\nfor b\n'''\n",
    "with open(a) as f, \\\n     open(b) as g:\n    pass\n",
    "import os; x = [i for i in y]\n",
    "if x: import os\n",
    "def f(): return 1\n",
    "class K: a = 1; b = (c,\n d)\n",
    "x = 1; y = 2\nassert (a,\n        b)\ndel a, \\\n    b\n",
    "from m import (a,\n    b)\nimport p.q as r, s\n",
    "raise E(\n  [x for x in y])\n",
    "return_ = 1\nglobal g\n",
]


@pytest.mark.parametrize("text", TRICKY)
def test_coded_lines_and_comprehensions_match_full_walk(text):
    facts = syntax.coded_facts(text)
    comps = sorted((c["lineno"], c["col"], c["ord"]) for c in facts["comprehensions"])
    assert (facts["num_lines"], comps) == full_walk_lines_and_comprehensions(text)


@pytest.mark.parametrize("text", TRICKY)
def test_documented_facts_match_full_walk(text):
    tree = ast.parse(text)
    f = syntax.documented_facts(tree)
    got = sorted(f["packages"]), sorted(f["params"]), f["n_vars"], sorted(f["nest_depths"])
    assert got == full_walk_documented(tree)
