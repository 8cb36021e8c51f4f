"""JSON people against a strict parse with Python's json module, row by row."""

from __future__ import annotations

import json

import pytest

from millrace.plans import people_jobs
from millrace.sources import records
from millrace.sources.tables import read_table
from tests.conftest import tables


def strict_person(doc: str):
    """(name, age) of a doc that is one JSON object, else None (NaN and Infinity rejected)."""
    def reject(constant):
        raise ValueError(constant)

    try:
        value = json.loads(doc, parse_constant=reject)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    name, age = value.get("name"), value.get("age")
    name = name if isinstance(name, str) else None
    ok_age = isinstance(age, int) and not isinstance(age, bool) and -(2 ** 63) <= age < 2 ** 63
    return name, age if ok_age else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_loader_matches_strict_parse(spark, folder):
    raw = read_table(spark, tables(folder), "person_json")
    loaded = records.load_person_json(raw)
    got = {r["rec_id"]: (r["name"], r["age"]) for r in loaded.rows.collect()}
    rejected = {r["rec_id"] for r in loaded.rejected.collect()}
    for r in raw.collect():
        want = strict_person(r["doc"])
        if want is None:
            assert r["rec_id"] in rejected and r["rec_id"] not in got
        else:
            assert got[r["rec_id"]] == want


def test_json_people_sql_returns_adults(spark):
    folder = tables("odd")
    adults = {r["rec_id"]: (r["name"], r["age"]) for r in people_jobs.json_people_sql(spark, folder).collect()}
    want = {r["rec_id"]: (r["name"], r["age"]) for r in people_jobs.json_people(spark, folder).collect()
            if r["age"] is not None and r["age"] >= 25}
    assert adults == want
