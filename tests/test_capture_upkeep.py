"""Changes of the feed's format and completing partly failed captures, against plain Python."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from pricetrail.plans import capture
from pricetrail.schemas import FEED_RESPONSES
from pricetrail.sources import tables
from pricetrail.sources.feed_format import feed_format_changes
from pricetrail.sources.missing import missing_items

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def good(r):
    try:
        value = json.loads(r["body"])
    except ValueError:
        return None
    return value if r["http_status"] == 200 and isinstance(value, list) else None


def paths(value, path="[]"):
    kind = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}.get(type(value), "number")
    inner = [(f"{path}.{k}", v) for k, v in value.items()] if kind == "object" else [(f"{path}[]", v) for v in value] if kind == "array" else []
    return {(path, kind)}.union(*(paths(v, p) for p, v in inner))


def changes_by_hand(responses):
    found = defaultdict(Counter)
    for r in responses:
        for record in good(r) or []:
            found[r["endpoint"], r["requested_at"].date()].update(paths(record))
    out = set()
    for endpoint, day in found:
        earlier = [d for e, d in found if e == endpoint and d < day]
        before = found[endpoint, max(earlier)] if earlier else None
        for key in {*found[endpoint, day], *(before or ())}:
            n = found[endpoint, day].get(key, 0)
            out.add((day, endpoint, *key, n, None if before is None else "gone" if not n else "same" if key in before else "new"))
    return out


def missing_by_hand(responses):
    value = lambda r, name: dict(p.partition("=")[::2] for p in r["request_params"].split("&")).get(name, "")
    out = set()
    for day in {r["requested_at"].date() for r in responses}:
        of = lambda e: [r for r in responses if r["endpoint"] == e and r["requested_at"].date() == day]
        tried, answered = Counter(), defaultdict(list)
        for r in of("deals"):
            tried[int(value(r, "pageNumber"))] += 1
            if good(r) is not None:
                answered[int(value(r, "pageNumber"))].append(good(r))
        last = max(tried, default=-1)
        wanted = list(range(last + 1)) + ([last + 1] if last < 0 or (answered[last] and all(answered[last])) else [])
        out |= {(day, "deals", str(p), tried[p]) for p in wanted if not answered[p]}
        games = {d["gameID"] for pages in answered.values() for p in pages for d in p if d.get("gameID") is not None}
        asked = [(set(value(r, "ids").split(",")), good(r) is not None) for r in of("games")]
        out |= {(day, "games", g, sum(g in ids for ids, _ in asked)) for g in games if not any(g in ids and ok for ids, ok in asked)}
        if all(good(r) is None for r in of("stores")):
            out.add((day, "stores", "", len(of("stores"))))
    return out


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stored_answers_equal_plain_python(spark, request, data):
    root = request.getfixturevalue(data)
    responses = tables.feed_responses(spark, root)
    rows = responses.collect()
    got = capture.feed_format_changes(spark, root).collect()
    assert {tuple(r) for r in got} == changes_by_hand(rows) and len(got) == len(changes_by_hand(rows))
    got = missing_items(responses.selectExpr("*", "to_date(requested_at) AS day")).collect()
    assert {tuple(r) for r in got} == missing_by_hand(rows) and len(got) == len(missing_by_hand(rows))


def answered(spark, rows):
    """Made-up answers: (endpoint, params, status, body, days after the first)."""
    return spark.createDataFrame([(i, e, p, NOON + dt.timedelta(d, i), s, b) for i, (e, p, s, b, d) in enumerate(rows)], FEED_RESPONSES)


def test_format_changes_of_made_up_records(spark):
    responses = answered(spark, [
        ("deals", "", 200, '[{"a": 1, "b": [true, {"c": null}], "a": "x"}, {"a": 2}]', 0),
        ("deals", "", 200, "[]", 1), ("deals", "", 200, '[{"z": 1}', 1), ("deals", "", 500, '[{"z": 1}]', 1),
        ("deals", "", 200, '[{"a": "1", "\\ud800": 1e999}, 5]', 2), ("stores", "", 200, "{}", 0),
    ])
    got = {(r["day"].day, r["path"], r["json_type"]): (r["records"], r["change"]) for r in feed_format_changes(responses).collect()}
    assert got == {
        (1, "[]", "object"): (2, None), (1, "[].a", "number"): (2, None), (1, "[].a", "string"): (1, None), (1, "[].b", "array"): (1, None),
        (1, "[].b[]", "boolean"): (1, None), (1, "[].b[]", "object"): (1, None), (1, "[].b[].c", "null"): (1, None),
        (3, "[]", "object"): (1, "same"), (3, "[]", "number"): (1, "new"), (3, "[].a", "string"): (1, "same"), (3, "[].\\ud800", "number"): (1, "new"),
        (3, "[].a", "number"): (0, "gone"), (3, "[].b", "array"): (0, "gone"), (3, "[].b[]", "boolean"): (0, "gone"),
        (3, "[].b[]", "object"): (0, "gone"), (3, "[].b[].c", "null"): (0, "gone"),
    }


PAGES = [[{"dealID": f"{p}-{i}", "gameID": str(30 * p + i)} for i in range(30)] for p in range(6)]


def feed_of(log, broken=()):
    """A made-up feed of six full pages that notes each request in a folder, as tasks run in other processes."""

    def fetch(endpoint, params):
        value = dict(p.partition("=")[::2] for p in params.split("&"))
        with open(os.path.join(log, f"{endpoint}-{os.urandom(6).hex()}"), "w") as f:
            f.write(value.get("pageNumber") or value.get("ids") or "")
        if endpoint in broken:
            return 500, ""
        if endpoint == "deals":
            page = int(value["pageNumber"])
            return 200, json.dumps(PAGES[page] if page < len(PAGES) else [])
        return 200, json.dumps([{"info": {"gameID": i}} for i in value["ids"].split(",")] if endpoint == "games" else [{"storeID": "1"}])

    return fetch


def test_resumed_capture_asks_only_for_what_is_missing(spark, workdir):
    page = lambda p: f"onSale=1&pageNumber={p}"
    stored = answered(spark, [
        ("deals", page(0), 200, json.dumps(PAGES[0]), 0), ("deals", page(1), 500, "", 0), ("deals", page(2), 200, json.dumps(PAGES[2]), 0),
        ("games", "ids=" + ",".join(map(str, range(25))) + "&format=array", 200, json.dumps([{"info": {"gameID": str(i)}} for i in range(25)]), 0),
        ("stores", "", 200, '[{"storeID": "7"}]', 0), ("stores", "", 200, "[]", 1),
    ])
    log, root = os.path.join(workdir, "log"), os.path.join(workdir, "snapshots")
    os.mkdir(log)
    status = capture.resume_capture_day(spark, stored, feed_of(log), root, NOON.date())
    assert {tuple(r)[1:] for r in status.collect()} == {(e, "written", 0) for e in ("deals", "games", "stores")}
    requests = [(n.split("-")[0], open(os.path.join(log, n)).read()) for n in os.listdir(log)]
    assert sorted(int(p) for e, p in requests if e == "deals") == [1, 3, 4, 5, 6]
    batches = [p.split(",") for e, p in requests if e == "games"]
    assert max(map(len, batches)) <= 25 and sorted(int(i) for b in batches for i in b) == list(range(25, 180))
    assert not [e for e, _ in requests if e == "stores"]
    read = lambda e: [json.loads(r["value"]) for r in spark.read.text(f"{root}/entity={e}/day={NOON.date()}").collect()]
    assert sorted(d["dealID"] for d in read("deals")) == sorted(d["dealID"] for p in PAGES for d in p)
    assert sorted(int(g["info"]["gameID"]) for g in read("games")) == list(range(180)) and read("stores") == [{"storeID": "7"}]


def test_an_entity_that_still_lacks_answers_keeps_its_snapshot(spark, workdir):
    log, root = os.path.join(workdir, "log"), os.path.join(workdir, "snapshots")
    os.mkdir(log)
    stored = answered(spark, [("deals", "pageNumber=0", 200, '[{"dealID": "a", "gameID": "1"}]', 0), ("deals", "pageNumber=1", 200, "[]", 0)])
    status = capture.resume_capture_day(spark, stored, feed_of(log, broken=("games",)), root, NOON.date())
    assert {tuple(r)[1:] for r in status.collect()} == {("deals", "written", 0), ("games", "incomplete", 1), ("stores", "written", 0)}
    assert "entity=deals" in os.listdir(root) and "entity=games" not in os.listdir(root)
