"""Tree walks, roll-ups, cycle detection and crawls on small hand-made trees."""

import datetime as dt

import pytest

from harvestframe import tables as T
from harvestframe.operators import crawl as W
from harvestframe.operators import tagsets as G
from harvestframe.operators import tree as E

CAT_SCHEMA = "id string, parent string, label string, has_children boolean, declared_count bigint"


def cats(spark, rows):
    return spark.createDataFrame(rows, CAT_SCHEMA)


def sample(spark):
    return cats(spark, [
        ("1", "0", "Topic", True, 10),
        ("11", "1", "Inner", True, 7),
        ("111", "11", "Leaf a", False, 5),
        ("112", "11", None, False, 2),
        ("112", "11", None, False, 2),        # repeated row
        ("5", "1", "Shared", False, 3),
        ("5", "2", "Shared", False, 3),       # a leaf under two parents
        ("2", "0", "Topic two", True, 3),
        ("9", "99", "Orphan", False, 1),      # parent unknown
        ("77", "5", "Under a leaf", False, 1),  # child of a leaf-flagged row
    ])


def test_walk_is_a_multiset_of_paths(spark):
    rows = E.walk_tree(sample(spark)).collect()
    got = sorted((r.id, r.parent, r.depth) for r in rows)
    assert got == sorted([("1", "0", 1), ("2", "0", 1), ("11", "1", 2), ("5", "1", 2),
                          ("5", "2", 2), ("111", "11", 3), ("112", "11", 3), ("112", "11", 3)])


def test_paths_and_levels(spark):
    paths = {(r.id, r.path, r.id_path) for r in E.category_paths(sample(spark)).collect()}
    assert ("112", "Topic > Inner > ", "1/11/112") in paths
    levels = {r.depth: (r.n_nodes, r.n_leaves, r.declared)
              for r in E.tree_level_counts(sample(spark)).collect()}
    assert levels == {1: (2, 0, 0), 2: (3, 2, 6), 3: (3, 3, 9)}


def test_cycle_fails_the_walk(spark):
    cyc = cats(spark, [("1", "0", "a", True, 0), ("2", "1", "b", True, 0),
                       ("1", "2", "a", True, 0)])
    with pytest.raises(Exception, match="cycle"):
        E.walk_tree(cyc).collect()
    assert sorted(r.id for r in E.category_cycles(cyc).collect()) == ["1", "2"]
    with pytest.raises(Exception, match="cycle"):
        E.rollup_counts(cyc, spark.createDataFrame(
            [], "rnum string, qname string, category string, title string, year string")).collect()


def test_cycles_ignore_nodes_below_a_cycle(spark):
    g = cats(spark, [("a", "b", None, True, 0), ("b", "a", None, True, 0),
                     ("c", "b", None, True, 0), ("d", "c", None, False, 0),
                     ("e", "e", None, True, 0)])
    assert sorted(r.id for r in E.category_cycles(g).collect()) == ["a", "b", "e"]


def test_cycles_that_follow_each_other_are_all_found(spark):
    pairs = [("a", "b"), ("b", "a"), ("b", "m"), ("m", "z"), ("z", "y"), ("y", "z")]
    g = cats(spark, [(child, parent, None, True, 0) for parent, child in pairs])
    assert sorted(r.id for r in E.category_cycles(g).collect()) == ["a", "b", "y", "z"]


def test_rollup_counts_each_leaf_once(spark):
    var = spark.createDataFrame(
        [("A1", "q", "5", "t", "2001"), ("A2", "q", "5", "t", "2001"),
         ("A3", "q", "111", "t", "2001")],
        "rnum string, qname string, category string, title string, year string")
    extra = cats(spark, [("1", "0", "T", True, 6000), ("5", "1", "L", False, 5001),
                         ("6", "1", "L", False, 5000), ("5", "6", "L", False, 5001),
                         ("111", "1", "L", False, 1)])
    got = {r.id: (r.declared_count, r.loaded_count, r.over_limit)
           for r in E.rollup_counts(extra, var).collect()}
    assert got == {"1": (6000, 3, False), "5": (5001, 2, True), "6": (5000, 2, False),
                   "111": (1, 1, False)}


def test_orphans_and_leaf_flags(spark):
    orphans = {r.id for r in E.orphan_categories(sample(spark)).collect()}
    assert orphans == {"9"}
    flags = {r.id: (r.has_children, r.n_children)
             for r in E.leaf_flag_conflicts(sample(spark)).collect()}
    assert flags == {"5": (False, 1)}


def test_crawl_uses_latest_usable_page_and_requested_parent(spark):
    t = dt.datetime(2014, 1, 1)
    later = dt.datetime(2014, 2, 1)
    pages = spark.createDataFrame([
        ("0", '{"id": 99.0, "nodes": [{"label": "T", "id": 1.0, "count": 2, '
              '"hasChildren": true}]}', None, t),
        ("1", '{"id": 1.0, "nodes": [{"label": "old", "id": 2.0, "count": 1, '
              '"hasChildren": false}]}', None, t),
        ("1", '{"id": 1.0, "nodes": [{"label": "new", "id": 3.0, "count": 1}]}', None, later),
        ("1", None, "HTTP 502", dt.datetime(2014, 3, 1)),
        ("7", '{"id": 7.0, "nodes": [{"label": "unreached", "id": 8.0}]}', None, t)],
        "key string, body string, error string, fetched_at timestamp_ntz")
    got = sorted((r.id, r.parent, r.label, r.has_children, r.depth)
                 for r in W.crawl_category_tree(pages).collect())
    assert got == [("1", "0", "T", True, 1), ("3", "1", "new", False, 2)]
    assert W.crawl_frontier(pages).count() == 0


def page(*children):
    nodes = ", ".join(f'{{"label": "n{i}", "id": {i}.0, "count": 1, "hasChildren": true}}' for i in children)
    return f'{{"id": 1.0, "nodes": [{nodes}]}}'


def test_frontier_lists_a_node_reached_twice_once(spark):
    t = dt.datetime(2014, 1, 1)
    pages = spark.createDataFrame(
        [("0", page(1, 2), None, t), ("1", page(3), None, t), ("2", page(3), None, t),
         ("3", page(4), None, t), ("4", None, "HTTP 502", t)],
        "key string, body string, error string, fetched_at timestamp_ntz")
    got = [tuple(r) for r in W.crawl_frontier(pages).collect()]
    assert got == [("4", "3", 3, "HTTP 502")]
    only_errors = W.crawl_frontier(pages.where("key = '4'")).collect()
    assert [tuple(r) for r in only_errors] == [("0", None, 0, None)]


def test_subtrees_return_their_variables(spark):
    cats = spark.createDataFrame(
        [("1", "0", "a", True, 9), ("2", "1", "b", False, 9000), ("3", "0", "c", False, 1)],
        T.SCHEMAS[T.CATEGORIES])
    names = spark.createDataFrame([("A1.00", "q", "2", "t", "2001"), ("B1.00", "q", "3", "t", "2001")],
                                  T.SCHEMAS[T.VARNAMES])
    found = E.subtree_variables(cats, names, "1")
    assert [r.rnum for r in found.collect()] == ["A1.00"]
    batches = G.assign_batches(G.ordered_tags(found)).collect()
    assert [tuple(r) for r in batches] == [(0, 0, "A100")]
