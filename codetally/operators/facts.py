"""The parse step: cleaned source text to syntax facts, on the executors.

Parsing Python has no JVM equivalent, so it is the one Python step of the
metric jobs.  It is an Arrow-batched UDF over the ``cleaned`` column: Spark
sends only the text to Python, keeps every other column in the JVM, and gets
back one struct of arrays per file.  The views below (``inline`` of one array
each) and all aggregates are then plain DataFrame work.
"""

from __future__ import annotations

import ast
import contextlib
import gc
import multiprocessing
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from codetally.functions import syntax

_i32, _str, _bool = pa.int32(), pa.string(), pa.bool_()

# Text parsed at once.  Its trees and facts take many times as much memory, and a
# batch from Spark can hold thousands of files.
SLICE_BYTES = 1 << 18

# Arrow types of the facts; the Spark types are derived from them, so the
# module imports on executors without a Spark session.
_CODED_ARROW = pa.struct([
    ("status", _str),
    ("error", pa.struct([("kind", _str), ("message", _str), ("lineno", _i32), ("col", _i32)])),
    ("num_lines", _i32),
    ("imports", pa.list_(pa.struct([
        ("lineno", _i32), ("col", _i32), ("ord", _i32), ("is_from", _bool),
        ("name", _str), ("module", _str), ("level", _i32)]))),
    ("functions", pa.list_(pa.struct([
        ("lineno", _i32), ("col", _i32), ("name", _str), ("n_params", _i32)]))),
    ("assigns", pa.list_(pa.struct([
        ("lineno", _i32), ("col", _i32), ("kind", _str), ("n_vars", _i32)]))),
    ("loops", pa.list_(pa.struct([
        ("lineno", _i32), ("col", _i32), ("height", _i32), ("absorbed", pa.list_(_i32))]))),
    ("comprehensions", pa.list_(pa.struct([
        ("lineno", _i32), ("col", _i32), ("ord", _i32), ("height", _i32)]))),
])
CODED_FACTS = from_arrow_type(_CODED_ARROW)


@contextlib.contextmanager
def _no_cyclic_gc():
    """Pause the cyclic garbage collector for one slice.  Syntax trees hold
    no reference cycles, yet their millions of small objects would trigger
    many full collections; reference counting still frees every tree."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


def _slices(columns: tuple[pa.Array, ...]) -> Iterator[list[tuple[str | None, ...]]]:
    """The rows of text columns in order, about ``SLICE_BYTES`` at once."""
    sizes = [pc.fill_null(pc.binary_length(column), 0).to_pylist() for column in columns]
    first = held = 0
    for end, size in enumerate(zip(*sizes, strict=True), 1):
        held += sum(size)
        if held >= SLICE_BYTES or end == len(columns[0]):
            yield list(zip(*(column.slice(first, end - first).to_pylist() for column in columns), strict=True))
            first, held = end, 0


def _write_slices(make: Callable, columns: tuple[pa.Array, ...], schema: pa.Schema, source: int, sink: int) -> None:
    """Write what ``make`` gives for each slice to the pipe's end ``sink``."""
    os.close(source)  # so that writing fails once nobody reads
    with open(sink, "wb") as out, pa.ipc.new_stream(out, schema) as stream:
        for rows in _slices(columns):
            with _no_cyclic_gc():
                made = make(rows)
            stream.write_batch(pa.record_batch([made], schema=schema))


def _parse_apart(
    make: Callable[[list[tuple]], pa.Array], batches: Iterable[tuple[pa.Array, ...]], arrow_type: pa.DataType,
) -> Iterator[pa.Array]:
    """What ``make`` gives for the rows of each slice, made in a forked process for each batch.

    Python keeps every name that it has parsed until the process ends, and Spark
    uses a worker for many tasks: a worker that parsed would grow with the table."""
    schema = pa.schema([("made", arrow_type)])
    for columns in batches:
        source, sink = os.pipe()
        parser = multiprocessing.get_context("fork").Process(
            target=_write_slices, args=(make, columns, schema, source, sink), daemon=True)
        parser.start()
        os.close(sink)
        try:
            with open(source, "rb") as inlet, pa.ipc.open_stream(inlet) as stream:
                for batch in stream:
                    yield batch.column(0)
            parser.join()
            if parser.exitcode:
                raise EOFError
        except (EOFError, OSError, pa.ArrowInvalid) as cut:
            parser.join()
            raise RuntimeError(f"the parsing process ended with exit code {parser.exitcode}") from cut
        finally:
            parser.kill()
            parser.join()


def _facts(one: Callable, batches: Iterable[tuple[pa.Array, ...]], arrow_type: pa.DataType) -> Iterator[pa.Array]:
    """What ``one`` gives for each row, slice by slice."""
    return _parse_apart(lambda rows: pa.array([one(*row) for row in rows], type=arrow_type), batches, arrow_type)


def parse_error(exc: Exception) -> dict:
    """Kind, message and position of a failed parse (position NULL when the
    parser gives none)."""
    if isinstance(exc, SyntaxError):
        return {"kind": type(exc).__name__, "message": exc.msg, "lineno": exc.lineno,
                "col": exc.offset}
    return {"kind": type(exc).__name__, "message": str(exc), "lineno": None, "col": None}


def _coded_one(text):
    if text is None:
        return None
    try:
        facts = syntax.coded_facts(text)
    except (SyntaxError, ValueError, RecursionError, MemoryError) as exc:
        return {"status": "syntax_error", "error": parse_error(exc)}
    facts["status"] = "ok" if facts["num_lines"] > 0 else "no_code"
    return facts


@F.arrow_udf(CODED_FACTS)
def coded_facts_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Facts of the reached syntax nodes of each cleaned text; NULL in, NULL out."""
    return _facts(_coded_one, zip(texts), _CODED_ARROW)


# Documented facts: every node counts, reached or not.
_DOCUMENTED_ARROW = pa.struct([
    ("variant", _str), ("packages", pa.list_(_str)), ("params", pa.list_(_i32)),
    ("n_vars", _i32), ("nest_depths", pa.list_(_i32)),
])
DOCUMENTED_FACTS = from_arrow_type(_DOCUMENTED_ARROW)


def _parse_or_none(text):
    try:
        return ast.parse(text)
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None


def _documented_one(plain, rewritten):
    if rewritten is None:
        return None
    tree, variant = None, None
    if plain is not None:
        tree = _parse_or_none(plain)
        variant = "plain" if tree is not None else None
    if tree is None:
        tree = _parse_or_none(rewritten)
        if tree is not None:
            variant = "rewritten" if plain is not None else "plain"
    if tree is None:
        return {"variant": None}
    try:
        facts = syntax.documented_facts(tree)
    except RecursionError:
        return {"variant": None}
    facts["variant"] = variant
    return facts


@F.arrow_udf(DOCUMENTED_FACTS)
def documented_facts_udf(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Facts over all nodes of each file, parsed from the text without the
    print rewrite, or from the rewritten text when only that parses.

    ``texts`` are those without (``plain``) and with the rewrite (``rewritten``).
    ``plain`` is NULL when it equals ``rewritten``, so a file without print
    statements is sent and parsed once; ``variant`` tells which text parsed
    (NULL when neither did)."""
    return _facts(_documented_one, texts, _DOCUMENTED_ARROW)


_NODE_ARROW = pa.list_(pa.struct([
    ("node_id", _i32), ("parent_id", _i32), ("field", _str), ("kind", _str),
    ("lineno", _i32), ("col", _i32), ("reached", _bool),
]))


NODES = from_arrow_type(_NODE_ARROW)


def _nodes(rows: list[tuple[str | None]]) -> pa.Array:
    """The nodes of each text; none for a text that is NULL or does not parse."""
    columns: dict[str, list] = {field.name: [] for field in _NODE_ARROW.value_type}
    ends = [0]
    for text, in rows:
        tree = None if text is None else _parse_or_none(text)
        if tree is not None:
            syntax.add_nodes(tree, **columns)
        ends.append(len(columns["node_id"]))
    arrays = [pa.array(columns[field.name], field.type) for field in _NODE_ARROW.value_type]
    return pa.ListArray.from_arrays(
        pa.array(ends, _i32), pa.StructArray.from_arrays(arrays, fields=list(_NODE_ARROW.value_type)), type=_NODE_ARROW)


@F.arrow_udf(NODES)
def syntax_nodes_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Every syntax-tree node of each cleaned text, linked to its parent."""
    return _parse_apart(_nodes, zip(texts), _NODE_ARROW)


_SHAPE_ARROW = pa.list_(pa.struct([
    ("lineno", _i32), ("col", _i32), ("name", _str), ("n_statements", _i32), ("shape", pa.binary()),
]))
SHAPES = from_arrow_type(_SHAPE_ARROW)


def _shapes_one(text):
    if text is None:
        return None
    try:
        return syntax.function_shapes(text)
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None


@F.arrow_udf(SHAPES)
def function_shapes_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The shape of every reached function of each cleaned text."""
    return _facts(_shapes_one, zip(texts), _SHAPE_ARROW)


# Spark repeats a deterministic function wherever a filter on its result can be
# moved to; this keeps it at one parse per file.
_parse_once = coded_facts_udf.asNondeterministic()


def parse_coded(cleaned: DataFrame) -> DataFrame:
    """Add ``facts`` (coded facts) and the final ``status`` to the output of
    ``files.cleaned_files``.  Only files not settled before parsing are sent
    to Python."""
    to_parse = F.when(F.col("pre_status").isNull(), F.col("cleaned"))
    return cleaned.withColumn("facts", _parse_once(to_parse)).withColumn(
        "status", F.coalesce(F.col("pre_status"), F.col("facts.status"))
    )


def parse_failures(parsed: DataFrame) -> DataFrame:
    """One row per distinct file that does not parse, with the parser's
    error kind, message and position."""
    e = F.col("facts.error")
    return parsed.where((F.col("status") == "syntax_error") & e.isNotNull()).select(
        "file_id", "repository_url", "path",
        e["kind"].alias("error_kind"), e["message"].alias("message"),
        e["lineno"].alias("lineno"), e["col"].alias("col"),
    )


def _view(parsed: DataFrame, field: str, columns: list[str]) -> DataFrame:
    ok = parsed.where(F.col("status") == "ok")
    return ok.select("file_id", F.inline(f"facts.{field}")).select("file_id", *columns)


def imported_names(parsed: DataFrame) -> DataFrame:
    """One row per name of each reached ``import`` or ``from ... import``
    (one view of the imports array, so the parse is evaluated once)."""
    return _view(parsed, "imports", ["name"])


def import_refs(parsed: DataFrame) -> DataFrame:
    """One row per name of each reached ``import`` statement (dotted module name)."""
    return _view(parsed, "imports", ["lineno", "col", "ord", "name", "is_from"]).where(
        ~F.col("is_from")
    ).drop("is_from")


def from_import_refs(parsed: DataFrame) -> DataFrame:
    """One row per name of each reached ``from ... import`` statement."""
    return _view(
        parsed, "imports", ["lineno", "col", "ord", "name", "module", "level", "is_from"]
    ).where(F.col("is_from")).drop("is_from")


def function_defs(parsed: DataFrame) -> DataFrame:
    """One row per reached non-async ``def`` with its ordinary parameters."""
    return _view(parsed, "functions", ["lineno", "col", "name", "n_params"])


def variable_defs(parsed: DataFrame) -> DataFrame:
    """One row per reached plain, annotated or augmented assignment."""
    return _view(parsed, "assigns", ["lineno", "col", "kind", "n_vars"])


def loop_heights(parsed: DataFrame) -> DataFrame:
    """One row per reached ``for`` with its height and the heights it absorbs."""
    return _view(parsed, "loops", ["lineno", "col", "height", "absorbed"])


def comprehension_loops(parsed: DataFrame) -> DataFrame:
    """One row per ``for`` clause of each reached comprehension."""
    return _view(parsed, "comprehensions", ["lineno", "col", "ord", "height"])


def syntax_nodes(cleaned: DataFrame) -> DataFrame:
    """One row per syntax-tree node of every file that parses."""
    to_parse = F.when(F.col("pre_status").isNull(), F.col("cleaned"))
    with_nodes = cleaned.select("file_id", F.inline_outer(syntax_nodes_udf(to_parse)))
    return with_nodes.where(F.col("node_id").isNotNull())


def function_shapes(cleaned: DataFrame) -> DataFrame:
    """One row per reached function of every file that parses, with its shape.
    A text without the word ``def`` has none and is not parsed."""
    to_parse = F.when(F.col("pre_status").isNull() & F.contains("cleaned", F.lit("def")), F.col("cleaned"))
    rows = cleaned.select("file_id", "repository_url", F.inline_outer(function_shapes_udf(to_parse)))
    return rows.where(F.col("lineno").isNotNull())


def reached_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes the metrics visit, each once."""
    return nodes.where(F.col("reached"))
