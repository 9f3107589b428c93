"""The ledger replay against a plain-Python walk of the same protocol."""

import datetime as dt
import random

from revlens.functions.columns import VALID_TRANSLATION
from revlens.operators import enrichment as E
from revlens.schema import MODEL_CALLS, TOPICS
import re

VALID = re.compile(VALID_TRANSLATION.replace(r"\z", r"\Z"))


def brute_force(rows):
    """Replay the protocol call by call from the ledger rows."""
    eff = {}
    for r in rows:
        key = (r[1], r[2], r[3], r[4])
        if key not in eff or (r[5], r[0]) > (eff[key][5], eff[key][0]):
            eff[key] = r
    out = {}
    for rid in {r[1] for r in rows}:
        def call(task, phase, no):
            r = eff.get((rid, task, phase, no))
            return (True, r[7]) if r is not None and r[6] == "ok" else (False, None)
        got, first, attempts = False, None, 5
        for no in range(1, 6):
            ok, reply = call("translate", "first", no)
            if ok:
                got, first, attempts = True, reply, no
                break
        calls = attempts
        if not got:
            text, status = "[EN: Cannot be translated]", "fallback"
        elif first is not None and VALID.match(first):
            text, status = first, "ok"
        else:
            errors, any_ok, last, text, status = 0, False, None, None, None
            for no in range(1, 26):
                calls += 1
                ok, reply = call("translate", "repair", no)
                if not ok:
                    errors += 1
                    if errors == 5:
                        break
                    continue
                any_ok, last = True, reply
                if reply is not None and VALID.match(reply):
                    text, status = reply, "repaired"
                    break
            if status is None:
                text, status = (last, "invalid") if any_ok else ("[EN: Cannot be translated]", "fallback")
        t_ok, raw, t_att = False, None, 5
        for no in range(1, 6):
            ok, reply = call("topic", "first", no)
            if ok:
                t_ok, raw, t_att = True, reply, no
                break
        t_status = "ok" if t_ok else "fallback"
        raw = raw if t_ok else "[Topic: Others]"
        topic = next((t for t in TOPICS if t in raw), raw) if raw is not None else None
        out[rid] = (text, status, calls, raw, topic, t_att, t_status)
    return out


def random_ledger(seed, reviews=60):
    # Invented model replies: well-formed, malformed and failed calls.
    rnd = random.Random(seed)
    replies = ["[EN: fine]", "EN: bad", "[EN: a [b]]", "[EN: ok]\n", "[EN: x]\r\n"]
    topics = ["[Topic: Network]", "Topic: Package.", "[Topic: Network, Package]", "[Topic: network]", "[Topic: Login]"]
    rows, cid = [], 0
    t0 = dt.datetime(2024, 5, 1)
    for i in range(reviews):
        rid = f"r{i:03d}"
        plan = [("translate", "first", 5), ("translate", "repair", 25), ("topic", "first", 5)]
        for task, phase, top in plan:
            for no in range(1, top + 1):
                if rnd.random() < 0.15:
                    continue
                for _ in range(2 if rnd.random() < 0.1 else 1):
                    cid += 1
                    ok = rnd.random() < 0.55
                    pool = topics if task == "topic" else replies
                    reply = (None if rnd.random() < 0.03 else rnd.choice(pool)) if ok else None
                    rows.append((cid, rid, task, phase, no, t0 + dt.timedelta(seconds=rnd.randint(0, 10_000)),
                                 "ok" if ok else "error", reply,
                                 None if ok else "Timeout", 10, 3 if ok else None))
    return rows


def test_replay_matches_brute_force(spark):
    rows = random_ledger(1) + random_ledger(2, 40)
    rows = [(i,) + r[1:] for i, r in enumerate(rows)]
    calls = spark.createDataFrame(rows, MODEL_CALLS)
    got = {r["review_id"]: (r["content_english"], r["translate_status"], r["translate_calls"], r["raw_reply"],
                            r["topic"], r["topic_attempts"], r["topic_status"])
           for r in E.enrichment_outcomes(calls).collect()}
    assert got == brute_force(rows)


def test_fallback_when_review_has_no_calls(spark):
    rows = spark.createDataFrame([("x", 2), ("y", 5), ("z", None)], "review_id string, score int")
    calls = spark.createDataFrame([], MODEL_CALLS)
    out = {r["review_id"]: (r["content_english"], r["topic"])
           for r in E.attach_enrichment(rows, E.enrichment_outcomes(calls), missing="fallback").collect()}
    assert out == {"x": ("[EN: Cannot be translated]", "Others"), "y": (None, None), "z": (None, None)}
