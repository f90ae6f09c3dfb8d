"""Plain-Python versions of the jobs that have no reference SQL, run on small tables.

They read the Parquet files row by row and follow the written rules directly, with the
standard-library JSON and XML parsers, so they share no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

BASE_URL = "svc.example/inv/servlet1/"


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


# ------------------------------------------------------------------------------------- JSON

def load_json(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def page_nodes(r):
    """The nodes list of a usable tree page, else None."""
    if r["error"] is not None or r["body"] is None:
        return None
    v, ok = load_json(r["body"])
    if ok and isinstance(v, dict) and isinstance(v.get("nodes"), list):
        return v["nodes"]
    return None


def tree_status(r):
    if r["error"] is not None or r["body"] is None:
        return "fetch_error", None
    v, ok = load_json(r["body"])
    if not ok:
        return "malformed", None
    if not isinstance(v, dict) or not isinstance(v.get("nodes"), list):
        return "unexpected_shape", None
    return ("empty" if not v["nodes"] else "ok"), len(v["nodes"])


def node_text(x):
    return None if x is None else str(int(float(x)))


def element(e):
    e = e if isinstance(e, dict) else {}
    return e.get("label"), node_text(e.get("id")), e.get("count"), e.get("hasChildren")


def parse_categories(base):
    out = []
    for r in table(base, "tree_responses"):
        nodes = page_nodes(r)
        for pos, e in enumerate(nodes or []):
            label, nid, count, hc = element(e)
            out.append((r["key"], pos, nid, label, hc, count, r["fetched_at"]))
    return out


def latest_pages(base):
    best = {}
    for r in table(base, "tree_responses"):
        nodes = page_nodes(r)
        if nodes is None:
            continue
        k = r["key"]
        cur = best.get(k)
        if cur is None or r["fetched_at"] > cur[0] or (
                r["fetched_at"] == cur[0] and r["body"] < cur[1]):
            best[k] = (r["fetched_at"], r["body"], nodes)
    return {k: v[2] for k, v in best.items()}


def crawl(base, root="0"):
    pages = latest_pages(base)
    out = []

    def visit(key, depth, path):
        for e in pages.get(key, []):
            label, nid, count, hc = element(e)
            hc = bool(hc) if hc is not None else False
            if nid in path:
                raise RuntimeError("cycle")
            out.append((nid, key, label, hc, count, depth))
            if hc:
                visit(nid, depth + 1, path | {nid})

    visit(root, 1, {root})
    return out, pages


def crawl_frontier(base, root="0"):
    rows = table(base, "tree_responses")
    last_err = {}
    for r in sorted(rows, key=lambda r: r["fetched_at"]):
        if r["error"] is not None:
            last_err[r["key"]] = r["error"]
    reached, pages = crawl(base, root)
    if root not in pages:
        return [(root, None, 0, last_err.get(root))]
    return [(i, p, d, last_err.get(i)) for i, p, _, hc, _, d in reached
            if hc and i not in pages]


def merge(base, root="0"):
    reached, _ = crawl(base, root)
    new = {}
    for i, p, label, hc, count, _ in reached:
        new.setdefault((i, p), set()).add((label, hc, count))
    old = defaultdict(set)
    for r in table(base, "categories"):
        old[(r["id"], r["parent"])].add((r["label"], r["has_children"], r["declared_count"]))
    out = []
    for key in set(new) | set(old):
        if key not in old:
            (vals,) = new[key]
            out.append((*key, "added", *vals))
        elif key not in new:
            vals = sorted(old[key], key=repr)[0]
            out.append((*key, "removed", *vals))
        else:
            (vals,) = new[key]
            change = "changed" if any(o != vals for o in old[key]) else "same"
            out.append((*key, change, *vals))
    return out


def status_of(body):
    v, ok = load_json(body)
    if ok and isinstance(v, dict) and isinstance(v.get("status_response"), dict):
        return v["status_response"]
    return None


def completed(base, terminal="S"):
    first = {}
    for r in table(base, "status_polls"):
        s = status_of(r["body"])
        if s is not None and s.get("state") == terminal:
            cand = (r["polled_at"], s.get("name"))
            if r["job"] not in first or cand < first[r["job"]]:
                first[r["job"]] = cand
    return first


# -------------------------------------------------------------------------------------- XML

def parse_xml(body):
    try:
        return ET.fromstring(body)
    except (ET.ParseError, ValueError):
        return None


def text(el):
    t = "".join(el.itertext())
    return t if t != "" else None


def first_text(row, name):
    el = row.find(name)
    return None if el is None else text(el)


def listing_status(r):
    if r["error"] is not None or r["body"] is None:
        return "fetch_error", None
    root = parse_xml(r["body"])
    if root is None:
        return "malformed", None
    if root.tag == "ERROR":
        return "server_error", None
    direct = [c for c in root if c.tag == "ROW"]
    if root.tag != "DATA" or len(list(root.iter("ROW"))) != len(direct):
        return "unexpected_shape", None
    if not direct:
        return "empty", 0
    for row in direct:
        if any(row.find(f) is None for f in ("RNUM", "QNAME", "TITLE", "YEAR")):
            return "missing_field", len(direct)
        if first_text(row, "RNUM") is None:
            return "missing_field", len(direct)
    return "ok", len(direct)


LISTING = ["RNUM", "QNAME", "TITLE", "VARTYPE", "YEAR", "VALIDN", "PREF"]


def parse_variables(base):
    out = []
    for r in table(base, "listing_responses"):
        if listing_status(r)[0] != "ok":
            continue
        rows = [c for c in parse_xml(r["body"]) if c.tag == "ROW"]
        for pos, row in enumerate(rows):
            out.append((r["key"], pos, r["fetched_at"], *[first_text(row, f) for f in LISTING]))
    return out


def latest_responses(base):
    rows = table(base, "listing_responses")
    seen = defaultdict(int)
    best = {}
    for r in rows:
        seen[r["key"]] += 1
        if r["error"] is None and r["body"] is not None and parse_xml(r["body"]) is not None:
            cur = best.get(r["key"])
            if cur is None or r["fetched_at"] > cur[0] or (
                    r["fetched_at"] == cur[0] and r["body"] < cur[1]):
                best[r["key"]] = (r["fetched_at"], r["body"])
    return [(k, f, b, seen[k]) for k, (f, b) in best.items()]


def parse_date(s):
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S") if s else None
    except ValueError:
        return None


def download_status(r):
    if r["error"] is not None or r["body"] is None:
        return "fetch_error", None, None
    root = parse_xml(r["body"])
    if root is None:
        return "malformed", None, None
    if root.tag != "DATA":
        return "unexpected_shape", None, None
    rows = [c for c in root if c.tag == "ROW"]
    return ("ok" if rows else "empty"), len(rows), rows


def download_rows(base):
    out = []
    for r in table(base, "download_responses"):
        status, _, rows = download_status(r)
        if status not in ("ok", "empty"):
            continue
        for pos, row in enumerate(rows):
            out.append({"key": r["key"], "fetched_at": r["fetched_at"], "pos": pos,
                        "date": parse_date(first_text(row, "DATE")),
                        "study": first_text(row, "STUDY"), "name": first_text(row, "NAME"),
                        "link": first_text(row, "LINK"), "size": first_text(row, "SIZE")})
    return out


def absolute(link):
    if link is None:
        return None
    stack = []
    for seg in (BASE_URL + link).split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            if stack:
                stack.pop()
        else:
            stack.append(seg)
    return "https://" + "/".join(stack)


def first_link(rows, job, name):
    cands = sorted((r["fetched_at"], r["pos"], r["link"]) for r in rows
                   if r["key"] == job and r["name"] == name)
    return cands[0][2] if cands else None


def resolve(base):
    rows = download_rows(base)
    return [(job, name, absolute(first_link(rows, job, name)))
            for job, (_, name) in completed(base).items()]


def receipts(base):
    return [(r["name"], r["submitted_at"], r["body"][4:])
            for r in table(base, "extract_receipts")
            if r["body"] is not None and r["body"].startswith("job:")]
