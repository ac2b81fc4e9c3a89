"""Per-file syntax facts, extracted from one cleaned Python text.

This is the only per-row Python in the metric jobs: ``ast.parse`` has no
JVM equivalent.  The helpers return plain lists and numbers; every count,
join and average over them is done by Spark.  The walk is iterative, so very
deep expressions never hit Python's recursion limit.

Reached nodes.  A node is *reached* when every step from the module down to
it goes through a followed field.  All fields are followed except these:
``If``/``While`` tests, a ``for`` loop's target, iterable and ``else`` block,
and a function definition's arguments, decorators, return annotation and
type parameters.  ``async for`` and ``async def`` are ordinary nodes, walked
in full.

Loop height.  Each reached node gets two numbers, folded bottom-up: ``h``,
its height, and ``p``, the height that shows through it to an enclosing
ordinary node.  For the statements ``s1..sk`` of a block:

* comprehension clause: ``h = p = 1``;
* ``for``: ``h = 1 + max h(si)``; ``p = max(h(s1..sk-1), p(sk))``;
* ``if``, ``while`` and ``def``: ``h = max h(si)``; ``p`` as for ``for``;
* any other node: ``h = p =`` the maximum over its reached children of
  ``h`` for a ``def`` child and ``p`` for the others.

A ``for`` *absorbs* ``h(si)`` of each body statement with ``h(si) > 0`` that
is not a plain assignment.
"""

from __future__ import annotations

import ast
import hashlib
import re
import typing

# Fields walked for the nodes that do not follow all of their children.
_FOLLOWED = {
    ast.If: ("body", "orelse"),
    ast.While: ("body", "orelse"),
    ast.For: ("body",),
    ast.FunctionDef: ("body",),
}


# Node classes whose instances are shared singletons (Load, Add, Eq, ...):
# they have no line number and no children, so they never change a metric.
_SINGLETONS = (ast.expr_context, ast.operator, ast.cmpop, ast.unaryop, ast.boolop)
_FIELD_CACHE: dict[type, tuple[str, ...]] = {}


def _holds_nodes(annotation, but: tuple[type, ...] = _SINGLETONS) -> bool:
    """Whether a field annotation admits syntax nodes other than ``but``."""
    if isinstance(annotation, type):
        return issubclass(annotation, ast.AST) and not issubclass(annotation, but)
    return any(_holds_nodes(a, but) for a in typing.get_args(annotation))


def _fields_of(t: type) -> tuple[str, ...]:
    """The followed fields of a node class that can hold child nodes."""
    fields = _FIELD_CACHE.get(t)
    if fields is None:
        followed = _FOLLOWED.get(t)
        if followed is not None:
            fields = followed
        else:
            types = getattr(t, "_field_types", None)
            if types is None:
                fields = tuple(f for f in t._fields if f not in ("ctx", "op", "ops"))
            else:
                fields = tuple(f for f in t._fields if _holds_nodes(types.get(f)))
        _FIELD_CACHE[t] = fields
    return fields


def _reached_children(node: ast.AST) -> list[ast.AST]:
    kids = []
    for name in _fields_of(type(node)):
        value = getattr(node, name, None)
        if isinstance(value, list):
            kids.extend(v for v in value if isinstance(v, ast.AST))
        elif isinstance(value, ast.AST):
            kids.append(value)
    return kids


# Parser line boundaries: line numbers in the tree count these.
_SOURCE_LINE_BREAK = re.compile("\r\n|\r|\n")


def _source_lines(text: str) -> list[str]:
    return _SOURCE_LINE_BREAK.split(text) if "\r" in text else text.split("\n")


def assignment_variables(node: ast.AST) -> int:
    """Variable count of an assignment: 1 per target, a tuple target counting
    its top-level elements; annotated and augmented assignments count 1."""
    if isinstance(node, ast.Assign):
        return sum(len(t.elts) if isinstance(t, ast.Tuple) else 1 for t in node.targets)
    return 1


_ASSIGN_KIND = {ast.Assign: "assign", ast.AnnAssign: "annassign", ast.AugAssign: "augassign"}
_RECORDED = (ast.Import, ast.ImportFrom, ast.FunctionDef, ast.Assign, ast.AnnAssign, ast.AugAssign)
_COMPREHENSIONS = (ast.ListComp, ast.SetComp, ast.DictComp, ast.GeneratorExp)
# Expressions and the statements that cannot contain other statements.
_EXPRESSION_LIKE = (ast.expr,) + tuple(getattr(ast, name) for name in (
    "Assign", "AugAssign", "AnnAssign", "Expr", "Return", "Delete", "Pass", "Break",
    "Continue", "Raise", "Assert", "Import", "ImportFrom", "Global", "Nonlocal", "TypeAlias",
) if hasattr(ast, name))


def coded_facts(text: str) -> dict:
    """Facts of the reached nodes of ``text``.

    Raises whatever ``ast.parse`` raises for text that does not parse."""
    tree = ast.parse(text)
    lines: set[int] = set()
    imports: list[dict] = []
    functions: list[dict] = []
    assigns: list[dict] = []
    loops: list[dict] = []
    comprehensions: list[dict] = []

    # Pass 1, pre-order over reached nodes: line numbers, facts, and each
    # inner node with its reached children.  A parent always comes before
    # its children, so pass 2 can fold heights over the list in reverse.
    #
    # Expressions and simple statements hold only expressions, which follow
    # all their fields; only a comprehension inside gives them a height, and
    # none holds a recorded statement.  So one that fits on one line whose
    # source line has no "for" (every comprehension has one) adds just its
    # line and its own fact: its descendants all start on that line and
    # have height 0.
    source = _source_lines(text)
    n_source = len(source)
    order: list[tuple[ast.AST, list[ast.AST]]] = []
    stack: list[ast.AST] = [tree]
    pop, push, add_line = stack.pop, stack.extend, lines.add
    leaf_like = _EXPRESSION_LIKE
    while stack:
        node = pop()
        lineno = getattr(node, "lineno", None)
        flat = False
        if lineno is not None:
            add_line(lineno)
            flat = (
                isinstance(node, leaf_like)
                and node.end_lineno == lineno
                and lineno <= n_source
                and "for" not in source[lineno - 1]
            )
        if isinstance(node, _RECORDED):
            _record(node, imports, functions, assigns)
        if flat:
            continue
        if isinstance(node, _COMPREHENSIONS):
            for ordinal, gen in enumerate(node.generators, 1):
                comprehensions.append({
                    "lineno": gen.target.lineno, "col": gen.target.col_offset,
                    "ord": ordinal, "height": 1,
                })
        kids = _reached_children(node)
        if kids:
            order.append((node, kids))
            push(kids)

    # Pass 2: bottom-up fold of (h, p); absent entries are 0.
    height: dict[int, int] = {}
    shown: dict[int, int] = {}
    for node, kids in reversed(order):
        t = type(node)
        if t is ast.comprehension:
            height[id(node)] = shown[id(node)] = 1
        elif t in _FOLLOWED:
            hs = [height.get(id(k), 0) for k in kids]
            top = max(hs)
            through = max(max(hs[:-1], default=0), shown.get(id(kids[-1]), 0))
            if t is ast.For:
                absorbed = [
                    h for k, h in zip(kids, hs) if h > 0 and type(k) is not ast.Assign
                ]
                loops.append({
                    "lineno": node.lineno, "col": node.col_offset,
                    "height": top + 1, "absorbed": absorbed,
                })
                top += 1
            if top:
                height[id(node)] = top
            if through:
                shown[id(node)] = through
        else:
            h = 0
            for k in kids:
                v = height.get(id(k), 0) if type(k) is ast.FunctionDef else shown.get(id(k), 0)
                if v > h:
                    h = v
            if h:
                height[id(node)] = shown[id(node)] = h

    loops.sort(key=lambda r: (r["lineno"], r["col"]))
    return {
        "num_lines": len(lines),
        "imports": imports,
        "functions": functions,
        "assigns": assigns,
        "loops": loops,
        "comprehensions": comprehensions,
    }


def _record(node, imports, functions, assigns) -> None:
    if isinstance(node, ast.Import):
        for ordinal, alias in enumerate(node.names, 1):
            imports.append({
                "lineno": node.lineno, "col": node.col_offset, "ord": ordinal,
                "is_from": False, "name": alias.name, "module": None, "level": 0,
            })
    elif isinstance(node, ast.ImportFrom):
        for ordinal, alias in enumerate(node.names, 1):
            imports.append({
                "lineno": node.lineno, "col": node.col_offset, "ord": ordinal,
                "is_from": True, "name": alias.name, "module": node.module,
                "level": node.level or 0,
            })
    elif isinstance(node, ast.FunctionDef):
        functions.append({
            "lineno": node.lineno, "col": node.col_offset, "name": node.name,
            "n_params": len(node.args.args),
        })
    elif type(node) in _ASSIGN_KIND:
        assigns.append({
            "lineno": node.lineno, "col": node.col_offset,
            "kind": _ASSIGN_KIND[type(node)], "n_vars": assignment_variables(node),
        })


# Fields that hold statements.  Every fact of the documented metrics comes
# from a statement (imports, definitions, assignments, loops), and statements
# sit only in these fields, never inside expressions.
_STATEMENT_FIELDS = ("body", "orelse", "finalbody", "handlers", "cases")


def documented_facts(tree: ast.AST) -> dict:
    """Facts over every statement of a parsed tree, reached or not.

    ``packages``: first dotted component of each absolute import's module.
    ``params``: all parameters of each ``def`` and ``async def``.
    ``n_vars``: variable count over all assignments.
    ``nest_depths``: for each outermost ``for``/``async for``, the length of
    the longest chain of such loops, each inside the previous."""
    packages: list[str] = []
    params: list[int] = []
    n_vars = 0
    nest_depths: list[int] = []
    loop_types = (ast.For, ast.AsyncFor)

    # (node, loops enclosing it and itself, index of its outermost loop)
    stack: list[tuple[ast.AST, int, int]] = [(tree, 0, -1)]
    while stack:
        node, depth, top = stack.pop()
        if isinstance(node, loop_types):
            depth += 1
            if depth == 1:
                top = len(nest_depths)
                nest_depths.append(1)
            elif depth > nest_depths[top]:
                nest_depths[top] = depth
        elif isinstance(node, ast.Import):
            packages.extend(a.name.split(".", 1)[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom):
            if not node.level and node.module:
                packages.append(node.module.split(".", 1)[0])
        elif isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
            a = node.args
            params.append(
                len(a.posonlyargs) + len(a.args) + len(a.kwonlyargs)
                + (a.vararg is not None) + (a.kwarg is not None)
            )
        elif type(node) in _ASSIGN_KIND:
            n_vars += assignment_variables(node)
        for name in _STATEMENT_FIELDS:
            value = getattr(node, name, None)
            if isinstance(value, list):
                stack.extend((child, depth, top) for child in value)

    return {
        "packages": packages,
        "params": params,
        "n_vars": n_vars,
        "nest_depths": nest_depths,
    }


# Per node class: its name, whether its nodes have a place in the text, and the fields
# that can hold nodes, last first, each with whether it is followed.
_NODE_CLASSES: dict[type, tuple[str, bool, tuple[tuple[str, bool], ...]]] = {}


def _node_class(t: type) -> tuple[str, bool, tuple[tuple[str, bool], ...]]:
    types, followed = getattr(t, "_field_types", None), _FOLLOWED.get(t)
    fields = tuple(
        (f, followed is None or f in followed) for f in reversed(t._fields)
        if types is None or _holds_nodes(types.get(f), but=()))
    known = _NODE_CLASSES[t] = t.__name__, "lineno" in t._attributes, fields
    return known


def add_nodes(
    tree: ast.AST, node_id: list, parent_id: list, field: list, kind: list, lineno: list, col: list, reached: list,
) -> None:
    """Append every node of a parsed tree to the columns, linked to its parent, with
    whether the metrics reach it.  Node ids are pre-order positions, the module being 0."""
    stack: list[tuple[ast.AST, int | None, str | None, bool]] = [(tree, None, None, True)]
    pop, push, classes = stack.pop, stack.append, _NODE_CLASSES
    add_parent, add_field, add_kind = parent_id.append, field.append, kind.append
    add_line, add_col, add_reached = lineno.append, col.append, reached.append
    number = 0
    while stack:
        node, parent, name, is_reached = pop()
        t = type(node)
        type_name, has_place, fields = classes.get(t) or _node_class(t)
        add_parent(parent)
        add_field(name)
        add_kind(type_name)
        add_reached(is_reached)
        if has_place:
            add_line(node.lineno)
            add_col(node.col_offset)
        else:
            add_line(None)
            add_col(None)
        for child_field, followed in fields:
            value = getattr(node, child_field)
            if type(value) is list:
                below = is_reached and followed
                for child in reversed(value):
                    if child is not None:
                        push((child, number, child_field, below))
            elif value is not None:
                push((value, number, child_field, is_reached and followed))
        number += 1
    node_id.extend(range(number))


# Per node class: its name, whether it is a statement, and the fields that can hold nodes.
_SHAPE_CLASSES: dict[type, tuple[str, bool, tuple[str, ...]]] = {}


def _shape_class(t: type) -> tuple[str, bool, tuple[str, ...]]:
    """What ``_SHAPE_CLASSES`` has of a node class.  ``ctx`` is left out: whether an
    expression is read, assigned or deleted follows from where it stands."""
    types = getattr(t, "_field_types", None)
    fields = tuple(f for f in t._fields if f != "ctx" and (types is None or _holds_nodes(types.get(f), but=())))
    known = _SHAPE_CLASSES[t] = t.__name__, issubclass(t, ast.stmt), fields
    return known


def _reached_functions(tree: ast.AST) -> tuple[list[ast.FunctionDef], set[ast.FunctionDef]]:
    """The reached non-async functions that no other one holds, and all reached ones."""
    outermost: list[ast.FunctionDef] = []
    reached: set[ast.FunctionDef] = set()
    stack: list[tuple[ast.AST, bool]] = [(tree, False)]
    while stack:
        node, inside = stack.pop()
        if isinstance(node, ast.FunctionDef):
            reached.add(node)
            if not inside:
                outermost.append(node)
            inside = True
        for name in _FOLLOWED.get(type(node), _STATEMENT_FIELDS):
            stack.extend((child, inside) for child in getattr(node, name, ()))
    return outermost, reached


def function_shapes(text: str) -> list[dict]:
    """Every reached non-async ``def`` with the number of statements inside it and
    a digest of its shape: the types of its nodes, by field and in order.

    A node is written as its type and the length of each of its lists, then its
    entries; an absent one is a dash.  Only functions are written, not what is around them."""
    outermost, reached = _reached_functions(ast.parse(text))
    functions: list[dict] = []
    tokens: list[str] = []
    n_statements = 0
    # Nodes to write, or a function to close: its node, first token and statements before.
    stack: list = outermost
    pop, push, extend, write, classes = stack.pop, stack.append, stack.extend, tokens.append, _SHAPE_CLASSES
    while stack:
        node = pop()
        if node is None:
            write("-")
            continue
        t = type(node)
        if t is tuple:
            function, first, before = node
            shape = hashlib.sha256(" ".join(tokens[first:]).encode())
            # A function around this one takes over the digest.
            tokens[first:] = [shape.hexdigest()]
            functions.append({
                "lineno": function.lineno, "col": function.col_offset, "name": function.name,
                "n_statements": n_statements - before, "shape": shape.digest()})
            continue
        name, is_statement, fields = classes.get(t) or _shape_class(t)
        if is_statement:
            n_statements += 1
            if t is ast.FunctionDef and node in reached:
                push((node, len(tokens), n_statements))
        write(name)
        for field in fields:
            value = getattr(node, field)
            if type(value) is list:
                write(str(len(value)))
                extend(value)
            else:
                push(value)
    return functions
