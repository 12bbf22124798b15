"""Faults of nested documents and answers to queued load-port requests; all requests here are made up for the test."""

import json

from pyspark.sql import functions as F

from waferline.catalog import read_table
from waferline.operators.nested import document_faults
from waferline.plans.loadport import loadport_transits
from waferline.plans.loadport_requests import REQUEST_RULE, loadport_request_batch
from waferline.sources.versioned import read_current


def request(tools, fab="FAB_A", start="2025-10-01", end="2025-12-30", entrances=("LP1", "LP2"), exits=("LP3", "LP4")):
    return {
        "userinfo": {"username": "someone", "fab": fab},
        "payload": {"equip_ids": tools, "start_date": start, "end_date": end, "loadport_entrance": list(entrances), "loadport_exit": list(exits)},
    }


def test_faults_are_named_by_their_paths(spark):
    good = request(["T1", "T2"])
    bad_item = request(["T1", None, 5, ["T2"]], fab="FAB_C")
    extra = request([])
    extra["payload"]["priority"] = {"a": 1}
    del extra["payload"]["end_date"]
    extra["userinfo"]["username"] = None
    wrong_kinds = {"userinfo": ["x"], "payload": request("T1", start=20251001)["payload"], "Payload": 1}
    cases = [
        (good, []), (request([]), []),
        (bad_item, ["payload.equip_ids.1", "payload.equip_ids.2", "payload.equip_ids.3", "userinfo.fab"]),
        (extra, ["payload.end_date", "payload.priority", "userinfo.username"]),
        (wrong_kinds, ["Payload", "payload.equip_ids", "payload.start_date", "userinfo"]),
        ({}, ["payload", "userinfo"]), ([good], ["$"]), ("text", ["$"]), (None, ["$"]),
    ]
    rows = [(i, json.dumps(document)) for i, (document, _) in enumerate(cases)] + [(100, "{not json"), (101, None)]
    got = spark.createDataFrame(rows, "id int, request string").select("id", document_faults(F.col("request"), REQUEST_RULE))
    assert dict(map(tuple, got.collect())) == {**{i: faults for i, (_, faults) in enumerate(cases)}, 100: ["$"], 101: ["$"]}


def test_requests_together_give_what_each_gives_alone(spark, root, scratch):
    events = read_table(spark, root, "equip_events")
    asked = {
        "default": request(["FRN-0131", "FRN-0103", "RTX-0110", "NIT-0124"]),
        "repeated tool": request(["FRN-0131", "FRN-0131"]),
        "other ports": request(["FRN-0131"], "FAB_B", entrances=["LP1", "LP4"], exits=["LP1", "LP2", "LP4"]),
        "short": request(["FRN-0131", "NIT-0124"], start="2025-11-01", end="2025-11-05"),
        "no such day": request(["FRN-0131"], start="soon"),
        "invalid": {"userinfo": {}},
    }
    queue = spark.createDataFrame([(name, json.dumps(r)) for name, r in asked.items()], "name string, request string")
    got = {r["name"]: r for r in loadport_request_batch(queue, events, scratch).collect()}
    written = read_current(spark, f"{scratch}/transits")
    for name, r in list(asked.items())[:4]:
        p = r["payload"]
        alone = loadport_transits(
            events, r["userinfo"]["fab"], p["equip_ids"], p["start_date"], p["end_date"], p["loadport_entrance"], p["loadport_exit"],
        )
        mine = written.where(F.col("request.name") == name).drop("request")
        assert alone.count() == mine.count() == got[name].transits > 0
        assert mine.exceptAll(alone).isEmpty()
    assert got["no such day"].transits == 0 and got["no such day"].errors == []
    assert got["invalid"].transits is None and got["invalid"].errors == ["payload", "userinfo.fab", "userinfo.username"]
    assert [r["name"] for r in read_current(spark, f"{scratch}/quarantine").collect()] == ["invalid"]
