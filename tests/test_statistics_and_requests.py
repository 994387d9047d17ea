"""Statistics long form and request parsing against plain-Python versions."""

from __future__ import annotations

import json
import math
import os

from tasador.functions.text import dedupe_names, sanitize_name
from tasador.ml.requests import parse_requests, request_instances
from tasador.operators.statistics import long_fields, statistics_long_form
from tests.conftest import data_root


def _number(text):
    if text is None:
        return None
    t = text.strip()
    if t in ("", ".."):
        return None
    try:
        return float(t.replace(".", "").replace(",", "."))
    except ValueError:
        return None


def _python_long_form(rows):
    by_ds = {}
    for ds, n, line in rows:
        by_ds.setdefault(ds, {})[n] = line
    out, cells = set(), set()
    for ds, lines in by_ds.items():
        names = dedupe_names([sanitize_name(h) for h in lines[1].split(";")])
        for n, line in lines.items():
            if n == 1:
                continue
            fields = line.split(";")
            for i, name in enumerate(names):
                v = fields[i] if i < len(fields) else None
                cells.add((ds, n, name, v if v != "" else None))
            if "Periodo" in names:
                p = names.index("Periodo")
                for i in range(p + 1, len(names)):
                    v = _number(fields[i] if i < len(fields) else None)
                    out.add((ds, n, fields[0].strip(), fields[p].strip() if p < len(fields) else None,
                             names[i], v))
    return out, cells


def test_statistics_match_plain_python(spark):
    path = os.path.join(data_root(), "sf0.01")
    lines = spark.read.parquet(f"{path}/open_statistics.parquet")
    want_long, want_cells = _python_long_form([tuple(r) for r in lines.collect()])
    got_long = {tuple(r) for r in statistics_long_form(lines).collect()}
    got_cells = {tuple(r) for r in long_fields(lines).collect()}
    assert got_cells == want_cells
    norm = lambda rows: {tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows}
    assert norm(got_long) == norm(want_long)


def _python_instances(rows):
    out = set()
    for rid, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("instances"), list):
            continue
        for i, inst in enumerate(doc["instances"]):
            if (isinstance(inst, list) and len(inst) == 8
                    and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in inst)):
                out.add((rid, i, tuple(float(v) for v in inst)))
    return out


def test_request_parsing_matches_plain_python(spark):
    # Made-up bodies: valid, short, a null, a number as text, cut off, no
    # instances, another key, not an object, and a retry of the first body.
    bodies = [
        (1, '{"instances": [[1, 0, 40.4, -3.7, 2, 70.0, 2024, 3], [1, 0, 40.4]]}'),
        (2, '{"instances": [[1, null, 40.4, -3.7, 2, 70.0, 2024, 3]]}'),
        (3, '{"instances": [[1, 0, 40.4, -3.7, 2, "70", 2024, 3]]}'),
        (4, '{"instances": [[1, 0, 40.4'),
        (5, '{"instances": []}'),
        (6, '{"rows": [[1, 0, 40.4, -3.7, 2, 70.0, 2024, 3]]}'),
        (7, '[[1, 0, 40.4, -3.7, 2, 70.0, 2024, 3]]'),
        (8, '{"instances": [[1, 0, 40.4, -3.7, 2, 70.0, 2024, 3], [1, 0, 40.4]]}'),
    ]
    df = spark.createDataFrame(bodies, "request_id bigint, body string")
    inst = request_instances(parse_requests(df)).where("instance_error IS NULL").collect()
    got = {(r["request_id"], r["instance_index"], tuple(r[f] for f in
            ["bathrooms", "isparking", "latitude", "longitude", "rooms", "size", "year", "quarter"]))
           for r in inst}
    assert got == _python_instances(bodies)
    errors = {r["request_id"]: r["body_error"] for r in parse_requests(df).collect()}
    assert errors[4] == "unparseable_body" and errors[6] == "no_instances_array" and errors[7] == "body_not_object"

    path = os.path.join(data_root(), "sf0.01")
    real = spark.read.parquet(f"{path}/scoring_requests.parquet").select("request_id", "body")
    inst = request_instances(parse_requests(real)).where("instance_error IS NULL").collect()
    got = {(r["request_id"], r["instance_index"], tuple(r[f] for f in
            ["bathrooms", "isparking", "latitude", "longitude", "rooms", "size", "year", "quarter"]))
           for r in inst}
    assert got == _python_instances([tuple(r) for r in real.collect()])
