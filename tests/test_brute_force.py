"""Jobs without reference SQL against the plain-Python versions of their rules."""

import pytest
from pyspark.sql import functions as F

from harvestframe import tables as T
from harvestframe.plans import catalogue, extracts, jobs, tree
import plain_survey_rules as B
from duckdb_comparison import _key, _norm
from survey_tables import data_dir

SCALES = ["sf0.01", "odd"]


def same(df, expected):
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert got == want, (len(got), len(want), [r for r in got if r not in want][:3],
                         [r for r in want if r not in got][:3])


@pytest.mark.parametrize("scale", SCALES)
def test_tree_pages(spark, scale):
    base = data_dir(scale)
    same(tree.parse_categories(spark, base), B.parse_categories(base))
    audit = [(r["key"], r["fetched_at"], *B.tree_status(r), r["error"])
             for r in B.table(base, "tree_responses")]
    same(tree.audit_tree_responses(spark, base), audit)


@pytest.mark.parametrize("scale", SCALES)
def test_crawl(spark, scale):
    base = data_dir(scale)
    reached, _ = B.crawl(base)
    same(tree.crawl_category_tree(spark, base), reached)
    same(tree.crawl_frontier(spark, base), B.crawl_frontier(base))
    same(tree.merge_category_crawl(spark, base), B.merge(base))


@pytest.mark.parametrize("scale", SCALES)
def test_listings(spark, scale):
    base = data_dir(scale)
    same(catalogue.parse_variables(spark, base), B.parse_variables(base))
    audit = [(r["key"], r["fetched_at"], *B.listing_status(r))
             for r in B.table(base, "listing_responses")]
    audit = [(k, f, s, n if s in ("ok", "empty", "missing_field") else None)
             for k, f, s, n in audit]
    same(catalogue.audit_listing_responses(spark, base), audit)
    same(catalogue.latest_responses(spark, base), B.latest_responses(base))


@pytest.mark.parametrize("scale", SCALES)
def test_listing_work_lists(spark, scale):
    base = data_dir(scale)
    cats = B.table(base, "categories")
    loaded = {r["category"] for r in B.table(base, "varnames")}
    leaves = {r["id"] for r in cats if not r["has_children"]}
    pending = leaves - loaded
    ok = {r["key"] for r in B.table(base, "listing_responses")
          if B.listing_status(r)[0] == "ok"}
    urls = [(i, "https://svc.example/inv/servlet1?get=Results&criteria=TREENODE%7CEQ%7C" + i)
            for i in pending - ok]
    same(catalogue.listing_request_urls(spark, base), urls)
    declared = {}
    for r in cats:
        if not r["has_children"] and r["declared_count"] is not None:
            declared[r["id"]] = max(declared.get(r["id"], r["declared_count"]),
                                    r["declared_count"])
    errors = {r["key"] for r in B.table(base, "listing_responses")
              if r["error"] is None and r["body"] is not None
              and (root := B.parse_xml(r["body"])) is not None and root.tag == "ERROR"}
    over = [(i, declared.get(i), i in errors) for i in leaves
            if (declared.get(i) or 0) > 5000 or i in errors]
    same(catalogue.over_limit_categories(spark, base), over)


@pytest.mark.parametrize("scale", SCALES)
def test_downloads(spark, scale):
    base = data_dir(scale)
    rows = B.download_rows(base)
    same(jobs.parse_downloads(spark, base),
         [(r["key"], r["fetched_at"], r["pos"], r["date"], r["study"], r["name"], r["link"],
           r["size"]) for r in rows])
    own = {}
    for name, _, job in B.receipts(base):
        own.setdefault(job, set()).add(name)
    audit = []
    for r in B.table(base, "download_responses"):
        status, n, xrows = B.download_status(r)
        lists = status == "ok" and any(B.first_text(x, "NAME") in own.get(r["key"], set())
                                       for x in xrows)
        audit.append((r["key"], r["fetched_at"], status,
                      n if status in ("ok", "empty") else None, lists))
    same(jobs.audit_download_responses(spark, base), audit)
    groups = {}
    for r in rows:
        k = (r["name"], B.absolute(r["link"]))
        groups.setdefault(k, []).append(r)
    distinct = []
    for (name, url), rs in groups.items():
        dates = [r["date"] for r in rs if r["date"] is not None]
        first = min(rs, key=lambda r: (r["fetched_at"], r["pos"]))
        distinct.append((name, url, min(dates) if dates else None, first["size"], len(rs)))
    same(jobs.distinct_downloads(spark, base), distinct)


@pytest.mark.parametrize("scale", SCALES)
def test_job_links(spark, scale):
    base = data_dir(scale)
    resolved = B.resolve(base)
    same(jobs.resolve_downloads(spark, base), resolved)
    mis = []
    for job, name, url in resolved:
        if url is None:
            continue
        segs = url.split("/")
        idx = [i for i, s in enumerate(segs) if s == "downloads"]
        link_job = segs[idx[-1] + 1] if idx and idx[-1] + 1 < len(segs) else None
        if link_job != job:
            mis.append((job, name, url, link_job))
    same(jobs.misattributed_downloads(spark, base), mis)
    done = B.completed(base)
    rows = B.download_rows(base)
    track = []
    for name, submitted, job in B.receipts(base):
        fin = done.get(job, (None,))[0]
        url = B.absolute(B.first_link(rows, job, name)) if fin is not None else None
        track.append((job, name, submitted, fin, url))
    same(jobs.track_extract_jobs(spark, base), track)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_counts_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = {}
    for r in B.table(base, "varnames"):
        exact.setdefault(r["year"], set())
        if r["rnum"] is not None:
            exact[r["year"]].add(r["rnum"])
    for r in catalogue.approx_distinct_rnums(spark, base).collect():
        want = len(exact[r.year])
        assert abs(r.approx_rnums - want) <= 0.05 * want
    cells = extracts.read_extract_cells(spark, base)
    truth = {(r.file, r.pos): r.d for r in
             cells.groupBy("file", "pos").agg(F.count_distinct("raw").alias("d")).collect()}
    for r in extracts.approx_value_cardinality(spark, base).collect():
        want = truth.get((r.file, r.pos), 0)
        assert abs(r.approx_distinct - want) <= 0.05 * want


@pytest.mark.parametrize("scale", SCALES)
def test_sync_appends_latest_usable_listing_of_pending_leaves(spark, scale, tmp_path):
    from harvestframe.plans import loading

    base = data_dir(scale)
    cats = B.table(base, "categories")
    loaded = {r["category"] for r in B.table(base, "varnames")}
    pending = {r["id"] for r in cats if not r["has_children"]} - loaded
    best = {}
    for r in B.table(base, "listing_responses"):
        if r["key"] in pending and B.listing_status(r)[0] == "ok":
            cur = best.get(r["key"])
            if cur is None or r["fetched_at"] > cur["fetched_at"] or (
                    r["fetched_at"] == cur["fetched_at"] and r["body"] < cur["body"]):
                best[r["key"]] = r
    want = []
    for k, r in best.items():
        for row in [c for c in B.parse_xml(r["body"]) if c.tag == "ROW"]:
            want.append((B.first_text(row, "RNUM"), B.first_text(row, "QNAME"), k,
                         B.first_text(row, "TITLE"), B.first_text(row, "YEAR")))
    root = str(tmp_path / "store")
    same(loading.sync_varnames(spark, base, root), want)
    assert loading.sync_varnames(spark, base, root).count() == 0


def test_tables_are_dealt_out_on_request(spark):
    df = T.read_table(spark, data_dir("sf0.01"), T.STATUS_POLLS, partitions=5)
    assert df.rdd.getNumPartitions() == 5


def latest_listings(base, statuses):
    """The rows (rnum, qname, key, title, year) of each key's latest usable listing."""
    best = {}
    for r in B.table(base, "listing_responses"):
        if B.listing_status(r)[0] in statuses:
            order = (-r["fetched_at"].timestamp(), r["body"])
            best[r["key"]] = min(best.get(r["key"], order), order)
    return {k: [(B.first_text(row, "RNUM"), B.first_text(row, "QNAME"), k, B.first_text(row, "TITLE"),
                 B.first_text(row, "YEAR")) for row in B.parse_xml(body) if row.tag == "ROW"]
            for k, (_, body) in best.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuild_catalogue(spark, scale, tmp_path):
    from harvestframe.plans import loading

    base = data_dir(scale)
    reached, _ = B.crawl(base)
    leaves = {r[0] for r in reached if not r[3]}
    want = [row for k, rows in latest_listings(base, ("ok", "empty")).items() if k in leaves for row in rows]
    same(loading.rebuild_catalogue(spark, base, str(tmp_path)), want)
    files = list((tmp_path / "request_files").iterdir())
    assert sum(len(f.read_text().split("\n")) for f in files) == len(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tagset_progress(spark, scale):
    base = data_dir(scale)
    done = B.completed(base)
    offered = {(r["name"], r["key"]) for r in B.download_rows(base)}
    unpacked = {r["file"].partition("downloads/")[2].partition("/")[0]
                for r in B.table(base, "extract_lines")}
    want = []
    for path in (r["path"] for r in B.table(base, "tagset_files")):
        name = path.rpartition(".")[0] or path
        sent = [r["submitted_at"] for r in B.table(base, "extract_receipts") if r["name"] == name]
        own = {job for n, _, job in B.receipts(base) if n == name}
        stage = ("unpacked" if own & unpacked else "offered" if any((name, j) in offered for j in own)
                 else "finished" if own & done.keys() else "accepted" if own
                 else "rejected" if sent else "new")
        want.append((path, name, len(sent), max(sent, default=None), stage))
    same(jobs.tagset_progress(spark, base), want)


def test_typed_tables_are_totalled(spark, tmp_path):
    base = data_dir("sf0.001")
    got = {r.file: r for r in extracts.typed_extract_tables(spark, base, str(tmp_path)).collect()}
    cells = extracts.read_extract_cells(spark, base)
    typed = cells.groupBy("file", "pos").agg(
        F.bool_and(F.col("value").isNotNull()).alias("ok"), F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("s"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    for file, row in got.items():
        own = [c for c in typed if c.file == file]
        numbers = [c for c in own if c.ok]
        assert row.total == sum(c.s for c in numbers)
        assert row.n_rows == max((c.n for c in own), default=0)
        assert row.n_string == row.n_columns - len(numbers)
        assert row.n_narrow == sum(c.lo >= -2**31 and c.hi < 2**31 for c in numbers)


@pytest.mark.parametrize("scale", SCALES)
def test_leaf_load_status(spark, scale):
    base = data_dir(scale)
    leaves, declared = set(), {}
    for r in B.table(base, "categories"):
        if not r["has_children"]:
            leaves.add(r["id"])
            if r["declared_count"] is not None:
                declared[r["id"]] = max(declared.get(r["id"], r["declared_count"]),
                                        r["declared_count"])
    loaded = {}
    for r in B.table(base, "varnames"):
        loaded[r["category"]] = loaded.get(r["category"], 0) + 1
    resp = {}
    for r in B.table(base, "listing_responses"):
        resp.setdefault(r["key"], []).append((r["fetched_at"], B.listing_status(r)[0]))
    want = []
    for i in leaves:
        dc, n, rs = declared.get(i), loaded.get(i, 0), resp.get(i, [])
        last = min(rs, key=lambda x: (-x[0].timestamp(), x[1]))[1] if rs else None
        statuses = {s for _, s in rs}
        if n > 0 and (dc is None or n >= dc):
            state = "loaded"
        elif n > 0:
            state = "partly_loaded"
        elif (dc is not None and dc > 5000) or "server_error" in statuses:
            state = "unlistable"
        elif "ok" in statuses:
            state = "listed"
        else:
            state = "pending"
        want.append((i, dc, n, len(rs), last, state))
    same(catalogue.leaf_load_status(spark, base), want)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_topic_tagsets(spark, scale):
    base = data_dir(scale)
    cats = B.table(base, "categories")
    children = {}
    for r in cats:
        children.setdefault(r["parent"], []).append(r)
    topics = {r["id"] for r in cats if r["parent"] == "0"}
    leaves_of = {}
    for t in topics:
        leaves, stack = set(), [(r, 1) for r in children.get(t, [])]
        while stack:
            r, d = stack.pop()
            if not r["has_children"]:
                leaves.add(r["id"])
            else:
                stack.extend((c, d + 1) for c in children.get(r["id"], []))
        leaves_of[t] = leaves
    by_cat = {}
    for r in B.table(base, "varnames"):
        by_cat.setdefault(r["category"], []).append(r["rnum"])
    want = []
    for t, leaves in leaves_of.items():
        rnums = sorted(rn for c in leaves for rn in by_cat.get(c, []))
        want += [(t, i // 5000, i % 5000, rn.replace(".", "")) for i, rn in enumerate(rnums)]
    same(tree.topic_tagsets(spark, base), want)


def _tags(body):
    out = []
    for piece in body.split("\n"):
        piece = piece[:-1] if piece.endswith("\r") else piece
        piece = piece.strip()
        if piece:
            out.append(piece)
    return out


def _header(line):
    line = line[1:] if line.startswith("\ufeff") else line
    return (line[:-1] if line.endswith("\r") else line).split(",")


@pytest.mark.parametrize("scale", SCALES)
def test_extract_tagset_check(spark, scale):
    base = data_dir(scale)
    headers = {r["file"]: _header(r["line"]) for r in B.table(base, "extract_lines")
               if r["line_no"] == 0}
    receipt = {}
    for name, _, job in B.receipts(base):
        receipt.setdefault(job, name)
    sets = {}
    for r in B.table(base, "tagset_files"):
        stem = r["path"].rsplit(".", 1)[0] if "." in r["path"] else r["path"]
        sets.setdefault(stem, (r["path"], r["body"]))
    want = []
    for f, head in headers.items():
        parts = f.split("downloads/", 1)
        job = parts[1].split("/")[0] if len(parts) == 2 and parts[1].split("/")[0] else None
        path, body = sets.get(receipt.get(job), (None, ""))
        tags = set(_tags(body))
        want.append((f, job, path, len(tags), len(head), len(tags - set(head)),
                     len(set(head) - tags)))
    same(extracts.extract_tagset_check(spark, base), want)


@pytest.mark.parametrize("scale", SCALES)
def test_select_tagset_cells(spark, scale):
    base = data_dir(scale)
    files = B.table(base, "tagset_files")
    chosen = min(r["path"] for r in files)
    tags = set(_tags(next(r["body"] for r in files if r["path"] == chosen)))
    by_file = {}
    for r in B.table(base, "extract_lines"):
        by_file.setdefault(r["file"], []).append(r)
    want = []
    for f, rows in by_file.items():
        head = _header(next(r["line"] for r in rows if r["line_no"] == 0))
        idp = head.index("A0000100") if "A0000100" in head else None
        for r in rows:
            if r["line_no"] == 0:
                continue
            line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            fields = [x[1:-1] if len(x) >= 2 and x[0] == '"' and x[-1] == '"' else x
                      for x in line.split(",")]
            if len(fields) != len(head):
                continue
            for pos, (var, raw) in enumerate(zip(head, fields)):
                if var in tags:
                    value = None
                    if raw.lstrip("-").isdigit() and raw.count("-") <= 1 and not raw.startswith("--"):
                        v = int(raw)
                        value = v if -2**63 <= v < 2**63 and raw.isascii() else None
                    want.append((f, r["line_no"], pos,
                                 fields[idp] if idp is not None else None, var, raw, value))
    same(extracts.select_tagset_cells(spark, base), want)
