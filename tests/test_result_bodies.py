"""Which published result bodies are accepted."""

import json

from codetally.operators.results import report_from_json

GOOD = {
    "repository_url": "https://example.org/a", "number of lines": 3, "libraries": ["x", "y"], "nesting factor": 0,
    "code duplication": 0.5, "average parameters": 1.25, "average variables": 1e-3,
}


def test_only_well_formed_reports_are_accepted(spark):
    """The malformed bodies are made up for the test."""
    good = json.dumps(GOOD)
    accepted = [good, f"  {good}\n", json.dumps(GOOD | {"libraries": []})]
    rejected = [
        None, "", "null", "[]", good[:-5], good.replace('"', "'"), good + " x", good + good, good + "," + good, f"[{good}]",
        json.dumps(GOOD | {"repository_url": 5}), json.dumps(GOOD | {"repository_url": {"a": 1}}),
        json.dumps(GOOD | {"libraries": [1, 2]}), json.dumps(GOOD | {"libraries": ["a", None]}), json.dumps(GOOD | {"libraries": "a"}),
        json.dumps(GOOD | {"nesting factor": "NaN"}), json.dumps(GOOD | {"nesting factor": float("nan")}),
        json.dumps(GOOD | {"number of lines": "3"}), json.dumps(GOOD | {"code duplication": None}),
        json.dumps({k: v for k, v in GOOD.items() if k != "libraries"}),
    ]
    rows = [(i, b) for i, b in enumerate(accepted + rejected)]
    df = spark.createDataFrame(rows, "delivery_tag BIGINT, body STRING").selectExpr("*", "current_timestamp() AS published_at")
    status = {r.delivery_tag: r.status for r in report_from_json(df).collect()}
    wrong = [b for i, b in rows if status[i] != ("ok" if i < len(accepted) else "invalid")]
    assert wrong == []
