"""Published result messages: decoding, merging and resuming.

A result body is one JSON object with spaced keys.  Decoding uses an
explicit schema (a defaulted ratio may be the integer 0), and a body is
valid only when every key is present with a value of its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetally.functions import text as T
from codetally.functions.sql_text import duckdb_strip

# Report keys as they appear in JSON, in their fixed order, with the
# column each one maps to.
JSON_KEYS = [
    ("repository_url", "repository_url"),
    ("number of lines", "number_of_lines"),
    ("libraries", "libraries"),
    ("nesting factor", "nesting_factor"),
    ("code duplication", "code_duplication"),
    ("average parameters", "average_parameters"),
    ("average variables", "average_variables"),
]

BODY_SCHEMA = (
    "`repository_url` STRING, `number of lines` BIGINT, `libraries` ARRAY<STRING>, "
    "`nesting factor` DOUBLE, `code duplication` DOUBLE, "
    "`average parameters` DOUBLE, `average variables` DOUBLE"
)

# Types of the values as written; all others are numbers.
JSON_TYPES = {"repository_url": "STRING$", "number_of_lines": "BIGINT$", "libraries": "ARRAY<(STRING|VOID)>$"}
NUMBER = "BIGINT|DECIMAL|DOUBLE|FLOAT"

REPORT_FIELDS = [c for _, c in JSON_KEYS]


def report_json(report: DataFrame) -> Column:
    """The JSON object of a report row, keys spaced and in fixed order."""
    return F.to_json(F.struct(*[F.col(c).alias(k) for k, c in JSON_KEYS]))


def report_to_json(report: DataFrame) -> DataFrame:
    """``line_id`` and the JSON text of each report row."""
    return report.select("line_id", report_json(report).alias("json"))


def decode_body(body: Column) -> Column:
    """Parse a body into a struct of report columns, NULL unless valid: one
    JSON object and nothing else, with a value of the right type per key."""
    value = F.try_parse_json(body)
    # In brackets, text after the object is an error or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    strict = value.isNotNull() & listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    for key, column in JSON_KEYS:
        kind = F.schema_of_variant(F.try_variant_get(value, f"$['{key}']", "variant"))
        strict = strict & F.coalesce(kind.rlike(f"^({JSON_TYPES.get(column, NUMBER)})"), F.lit(False))
    parsed = F.from_json(body, BODY_SCHEMA, {"mode": "PERMISSIVE"})
    valid = strict & parsed.isNotNull()
    for key, _ in JSON_KEYS:
        valid = valid & parsed[key].isNotNull()
    valid = valid & F.forall(parsed["libraries"], lambda x: x.isNotNull())
    return F.when(valid, F.struct(*[parsed[k].alias(c) for k, c in JSON_KEYS]))


def report_from_json(result_messages: DataFrame) -> DataFrame:
    """Every message with ``status`` ok or invalid and its typed fields."""
    d = result_messages.select("delivery_tag", "published_at", decode_body(F.col("body")).alias("r"))
    return d.select(
        "delivery_tag",
        F.when(F.col("r").isNotNull(), "ok").otherwise("invalid").alias("status"),
        *[F.col(f"r.{c}").alias(c) for c in REPORT_FIELDS],
    )


def valid_results(result_messages: DataFrame) -> DataFrame:
    """Accepted messages with their parsed fields and publish time."""
    d = result_messages.select(
        "delivery_tag", "published_at", decode_body(F.col("body")).alias("r")
    ).where(F.col("r").isNotNull())
    return d.select("delivery_tag", "published_at", *[F.col(f"r.{c}").alias(c) for c in REPORT_FIELDS])


def latest_by_repository(results: DataFrame) -> DataFrame:
    """One row per repository: the result with the greatest published_at,
    then delivery_tag; libraries sorted and distinct.  Order-independent
    and idempotent, so replays and redeliveries change nothing."""
    cols = REPORT_FIELDS[1:] + ["delivery_tag", "published_at"]
    latest = F.max_by(F.struct(*cols), F.struct("published_at", "delivery_tag"))
    g = results.groupBy("repository_url").agg(latest.alias("r"))
    return g.select(
        "repository_url", "r.number_of_lines",
        F.sort_array(F.array_distinct("r.libraries")).alias("libraries"),
        "r.nesting_factor", "r.code_duplication", "r.average_parameters",
        "r.average_variables", "r.delivery_tag", "r.published_at",
    )


def merge_results(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` valid results into the ``current`` merged table."""
    new = latest_by_repository(incoming)
    return new if current is None else latest_by_repository(current.unionByName(new))


def queued_urls(url_queue: DataFrame) -> DataFrame:
    """``msg_id`` and the stripped URL of each queued body (NULL if not UTF-8)."""
    return url_queue.select(
        "msg_id", T.py_strip(T.decode_utf8("body")).alias("repository_url")
    )


def pending_urls(url_queue: DataFrame, result_messages: DataFrame) -> DataFrame:
    """Distinct queued URLs without any valid published result."""
    q = queued_urls(url_queue).where(
        F.col("repository_url").isNotNull() & (F.col("repository_url") != "")
    )
    done = valid_results(result_messages).select("repository_url").distinct()
    per_url = q.groupBy("repository_url").agg(
        F.min("msg_id").alias("first_msg_id"), F.count("*").cast("long").alias("n_messages")
    )
    return per_url.join(done, "repository_url", "left_anti")


# Reference SQL (DuckDB, tables as views under their names).
URL_NORMALIZE_SQL = f"""
SELECT msg_id, {duckdb_strip('try(decode(body))')} AS repository_url FROM url_queue
"""

_VALID_RESULT = """
  coalesce(json_type(j) = 'OBJECT'
  AND json_type(j, '$.repository_url') = 'VARCHAR'
  AND json_type(j, '$."number of lines"') IN ('BIGINT', 'UBIGINT')
  AND json_type(j, '$.libraries') = 'ARRAY'
  AND coalesce(list_bool_and(list_transform(
        json_extract(j, '$.libraries[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
  AND json_type(j, '$."nesting factor"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$."code duplication"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$."average parameters"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$."average variables"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
"""

_PARSED = "(SELECT *, try_cast(body AS JSON) AS j FROM result_messages)"

REPORT_FROM_JSON_SQL = f"""
WITH m AS (SELECT delivery_tag, j, ({_VALID_RESULT}) AS ok FROM {_PARSED})
SELECT delivery_tag,
  CASE WHEN ok THEN 'ok' ELSE 'invalid' END AS status,
  CASE WHEN ok THEN json_extract_string(j, '$.repository_url') END AS repository_url,
  CASE WHEN ok THEN json_extract(j, '$."number of lines"')::BIGINT END AS number_of_lines,
  CASE WHEN ok THEN json_extract_string(j, '$.libraries[*]') END AS libraries,
  CASE WHEN ok THEN json_extract(j, '$."nesting factor"')::DOUBLE END AS nesting_factor,
  CASE WHEN ok THEN json_extract(j, '$."code duplication"')::DOUBLE END AS code_duplication,
  CASE WHEN ok THEN json_extract(j, '$."average parameters"')::DOUBLE END AS average_parameters,
  CASE WHEN ok THEN json_extract(j, '$."average variables"')::DOUBLE END AS average_variables
FROM m
"""

PENDING_URLS_SQL = f"""
WITH q AS (
  SELECT msg_id, {duckdb_strip('try(decode(body))')} AS repository_url FROM url_queue),
done AS (
  SELECT DISTINCT json_extract_string(j, '$.repository_url') AS repository_url
  FROM {_PARSED} WHERE {_VALID_RESULT})
SELECT repository_url, min(msg_id) AS first_msg_id, count(*)::BIGINT AS n_messages
FROM q
WHERE repository_url IS NOT NULL AND repository_url <> ''
  AND repository_url NOT IN (SELECT repository_url FROM done)
GROUP BY repository_url
"""

RESULTS_UPSERT_SQL = f"""
WITH m AS (
  SELECT delivery_tag, published_at, j FROM {_PARSED} WHERE {_VALID_RESULT}),
r AS (
  SELECT json_extract_string(j, '$.repository_url') AS repository_url,
    json_extract(j, '$."number of lines"')::BIGINT AS number_of_lines,
    list_sort(list_distinct(json_extract_string(j, '$.libraries[*]'))) AS libraries,
    json_extract(j, '$."nesting factor"')::DOUBLE AS nesting_factor,
    json_extract(j, '$."code duplication"')::DOUBLE AS code_duplication,
    json_extract(j, '$."average parameters"')::DOUBLE AS average_parameters,
    json_extract(j, '$."average variables"')::DOUBLE AS average_variables,
    delivery_tag, timezone('UTC', published_at) AS published_at,
    row_number() OVER (PARTITION BY json_extract_string(j, '$.repository_url')
                       ORDER BY published_at DESC, delivery_tag DESC) AS rk
  FROM m)
SELECT repository_url, number_of_lines, libraries, nesting_factor, code_duplication,
  average_parameters, average_variables, delivery_tag, published_at
FROM r WHERE rk = 1
"""
