"""Hand-made landed records with the awkward cases of real dumps, and a
plain-Python statement of the ingest rules to check the Spark jobs against.

All names, keys and bodies are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

UTC = datetime.timezone.utc


def _t(day: int, hour: int = 3) -> datetime.datetime:
    return datetime.datetime(2026, 1, day, hour, 0, 0, tzinfo=UTC).replace(tzinfo=None)


F1 = "landing/catalog/2026-01-01/shard-000-00000.json"
F2 = "landing/catalog/2026-01-02/shard-000-00001.json"
F3 = "landing/catalog/2026-01-03/shard-000-00002.json"
BROKEN = "landing/catalog/2026-01-04/shard-000-00003.json"
LATE_OLD = "landing/catalog/2025-12-31/shard-000-00009.json"


def game(name, **extra):
    body = {"name": name, "price": 9.99, "positive": 10, "negative": 2, "genres": ["Indie"],
            "estimated_owners": "0 - 20000", "release_date": "Oct 21, 2008"}
    body.update(extra)
    return json.dumps(body)


RECORDS = [
    # First dump day.
    (F1, 0, _t(1), "100", game("Alpha")),
    (F1, 1, _t(1), "200", game("Beta")),
    (F1, 2, _t(1), "300", "null"),
    (F1, 3, _t(1), "400", game("Delta")),
    (F1, 4, _t(1), "0123", game("Leading zero")),
    (F1, 5, _t(1), "123", game("No leading zero")),
    # Second dump day: an update, a record with its own _id, a repeated field
    # and a key listed twice in one file (the later position wins).
    (F2, 0, _t(2), "100", game("Alpha", price="4.99")),
    (F2, 1, _t(2), "500", '{"_id": "other", "name": "Echo", "price": 1}'),
    (F2, 2, _t(2), "600", '{"name": "First", "price": 1, "name": "Second"}'),
    (F2, 3, _t(2), "200", game("Beta old in file")),
    (F2, 4, _t(2), "200", game("Beta new in file")),
    (F2, 5, _t(2), "300", game("Gamma back")),
    (F2, 6, _t(2), "400", "42"),
    (F2, 7, _t(2), "700", '{"name": "Caf\\u00e9", "tags": {"a": 1}, "screenshots": []}'),
    # The second file landed again, identical rows.
    (F2, 0, _t(5), "100", game("Alpha", price="4.99")),
    (F2, 1, _t(5), "500", '{"_id": "other", "name": "Echo", "price": 1}'),
    (F2, 2, _t(5), "600", '{"name": "First", "price": 1, "name": "Second"}'),
    (F2, 3, _t(5), "200", game("Beta old in file")),
    (F2, 4, _t(5), "200", game("Beta new in file")),
    (F2, 5, _t(5), "300", game("Gamma back")),
    (F2, 6, _t(5), "400", "42"),
    (F2, 7, _t(5), "700", '{"name": "Caf\\u00e9", "tags": {"a": 1}, "screenshots": []}'),
    # Third dump day: content unchanged for 100, only key order and spacing differ.
    (F3, 0, _t(3), "100", '{"negative":2,"name":"Alpha","price":"4.99","positive":10,"genres":["Indie"],'
                          '"estimated_owners":"0 - 20000","release_date":"Oct 21, 2008"}'),
    (F3, 1, _t(3), "800", '"delisted"'),
    (F3, 2, _t(3), "900", "[]"),
    # A broken file: none of its rows count, not even the valid ones.
    (BROKEN, 0, _t(4), "100", game("Alpha from broken file")),
    (BROKEN, 1, _t(4), "1000", '{"name": "cut sho'),
    # A file of an older dump day that landed late: it loses to newer dumps.
    (LATE_OLD, 0, _t(6), "100", game("Alpha late but old")),
    (LATE_OLD, 1, _t(6), "1100", game("Only in late file")),
]


def countable():
    broken = set()
    for f, _, _, _, body in RECORDS:
        try:
            json.loads(body)
        except ValueError:
            broken.add(f)
    return [r for r in RECORDS if r[0] not in broken], broken


def newest():
    rows, _ = countable()
    best: dict[str, dict] = {}
    for f, pos, _, key, body in rows:
        versions = best.setdefault(key, {})
        versions[(f, pos)] = body
    return {k: (max(v), v[max(v)], len(v)) for k, v in best.items()}


def expected_documents():
    out = {}
    for key, (_, body, _) in newest().items():
        value = json.loads(body)
        if isinstance(value, dict):
            value["_id"] = key
            out[key] = value
    return out


def expected_change_log():
    rows, _ = countable()
    per_key: dict[str, dict] = {}
    for f, pos, _, key, body in rows:
        per_key.setdefault(key, {})[(f, pos)] = body
    out = set()
    for key, versions in per_key.items():
        prev = None
        for pos in sorted(versions):
            canon = json.dumps(json.loads(versions[pos]), sort_keys=True)
            if prev is None:
                out.add((key, pos[0], pos[1], "insert"))
            elif canon != prev:
                out.add((key, pos[0], pos[1], "update"))
            prev = canon
    return out


def records_df(spark, rows=None):
    from ludex.sources.records import RECORD_SCHEMA

    return spark.createDataFrame(rows if rows is not None else RECORDS, RECORD_SCHEMA)
