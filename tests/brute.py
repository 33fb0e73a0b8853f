"""Plain-Python versions of the app jobs, written from their definitions, for comparisons.

They run on lists of dicts (small tables only) and share nothing with the library
except the constants that define the result (settings list, envelope keys, markers).
"""

from __future__ import annotations

import base64
import binascii
import gzip
import json
import math
import zlib
from collections import defaultdict

from fleetlens.operators.blobs import SPARK_CONF_KEYS
from fleetlens.operators.events import INSIGHT_ENVELOPE_KEYS


def loads(text):
    """Parsed JSON object, or None for malformed text or a non-object."""
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def select_events(events, app_type, cluster, start, end):
    out = []
    for e in events:
        if e["entity_type"] != app_type or e["latest"] != 1 or e["cluster"] is None or e["cluster"] != cluster:
            continue
        if not (start <= e["created_at"] < end):
            continue
        if app_type == 2:
            if not (e["event_type"] == "SU" or e["event_name"] is not None):
                continue
        elif e["event_type"] != "SU":
            continue
        if app_type == 15 and (e["entity_id"].startswith("dag_") or e["entity_id"].startswith("application_")):
            continue
        out.append(e)
    return out


def cap_events(selected, n):
    ordered = sorted(selected, key=lambda e: (e["created_at"], e["seq"]), reverse=True)
    return ordered if n <= 0 else ordered[:n]


def recommendations_of(event):
    p = loads(event["json"])
    if p is None or not isinstance(p.get("cf"), dict):
        return []
    out = []
    for key, value in p["cf"].items():
        value = value if isinstance(value, dict) else {}
        out.append((p.get("va"), key, value.get("cset"), value.get("nset")))
    return out


def fold_apps(events):
    """id -> (user, queue, recommendations) for already selected and capped events."""
    by_app = defaultdict(list)
    for e in events:
        by_app[e["entity_id"]].append(e)
    result = {}
    for app, evs in by_app.items():
        oldest_first = sorted(evs, key=lambda e: (e["created_at"], e["seq"]))

        def first(key):
            for e in oldest_first:
                p = loads(e["json"])
                v = None if p is None else p.get(key)
                if isinstance(v, str) and v != "":
                    return v
            return "-"

        recs = [r for e in reversed(oldest_first) for r in recommendations_of(e)]
        result[app] = (first("usr"), first("q"), recs)
    return result


def first_docs(docs):
    best = {}
    for d in docs:
        if d["id"] not in best or d["seq"] < best[d["id"]]["seq"]:
            best[d["id"]] = d
    return best


def inflate(text):
    try:
        return gzip.decompress(base64.b64decode(text, validate=True)).decode("utf-8")
    except (binascii.Error, ValueError, OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def decoded_blobs(blobs):
    out = []
    for b in blobs:
        text = inflate(b["detail1"])
        out.append({**b, "detail": text if text is not None else b["detail1"], "encoded": text is not None})
    return out


def _text(value):
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def spark_conf(blobs):
    """id -> {setting: value} merged over conf blobs, newest blob per key."""
    best = defaultdict(dict)
    for b in sorted(decoded_blobs(blobs), key=lambda b: b["seq"]):
        if b["entity_type"] != "conf" or b["d1"] != "app":
            continue
        m = loads(b["detail"])
        if m is None:
            continue
        for k, v in m.items():
            if k in SPARK_CONF_KEYS:
                best[b["entity_id"]][k] = None if v is None else _text(v)
    return {k: v for k, v in best.items() if v}


def mr_rollup(dedup):
    out = {}
    for doc in dedup.values():
        jobs = doc.get("mrJobIds")
        if not jobs:
            continue
        distinct = list(dict.fromkeys(jobs))
        found = [dedup[j] for j in distinct if j in dedup]
        out[doc["id"]] = (len(distinct), len(found), sum(j["memorySeconds"] or 0 for j in found),
                          sum(j["vcoreSeconds"] or 0 for j in found))
    return out


def _as_long(value):
    try:
        number = float(value)
    except (TypeError, ValueError):
        return None
    if math.isnan(number) or math.isinf(number):
        return None
    return int(number)


def tez_rollup(dedup, blobs):
    first_app_blob = {}
    for b in sorted(decoded_blobs(blobs), key=lambda b: b["seq"]):
        if b["entity_type"] == "app" and b["entity_id"] not in first_app_blob:
            first_app_blob[b["entity_id"]] = b
    out = {}
    for doc in dedup.values():
        if doc.get("mrJobIds") or not doc.get("appid"):
            continue
        blob = first_app_blob.get(doc["appid"])
        m = None if blob is None else loads(blob["detail"])
        if m is None:
            out[doc["id"]] = (doc["appid"], False, 0, 0)
        else:
            out[doc["id"]] = (doc["appid"], True, _as_long(m.get("memorySeconds")) or 0,
                              _as_long(m.get("vcoreSeconds")) or 0)
    return out


def insights(events, app_ids):
    per_app = defaultdict(list)
    for e in events:
        if e["entity_id"] not in app_ids or e["latest"] != 1 or e["event_type"] == "SU":
            continue
        p = loads(e["json"])
        if p is None:
            continue
        body = {k: v for k, v in p.items() if k not in INSIGHT_ENVELOPE_KEYS}
        if "event" not in p and p.get("va") is not None:
            body["event"] = p["va"]
        per_app[e["entity_id"]].append(((e["created_at"], e["seq"]), body))
    return {a: [b for _, b in sorted(per_app.get(a, []), key=lambda x: x[0], reverse=True)] for a in app_ids}


def normal_cdf(z):
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def scores(apps):
    """id -> score for dicts with numRecs, duration, skew, split (already filtered)."""
    def standing(values):
        n = len(values)
        if n < 2:
            return lambda x: 1.0
        mean = sum(values) / n
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
        if sd == 0:
            return lambda x: 1.0
        return lambda x: normal_cdf((x - mean) / sd)

    recs = standing([a["numRecs"] for a in apps])
    dur = standing([a["duration"] for a in apps])
    out = {}
    for a in apps:
        bonus = 22 if a["skew"] and a["split"] else 8 if a["skew"] else 12 if a["split"] else 0
        out[a["id"]] = 28 * recs(a["numRecs"]) + 30 * dur(a["duration"]) + bonus
    return out


def mentions(recs, marker):
    return any(marker in "\u0000".join("" if x is None else x for x in r).lower() for r in recs)
