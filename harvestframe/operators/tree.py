"""Category tree operators: walks, paths, roll-ups and consistency checks.

The stored tree is an adjacency list ``categories(id, parent, label, has_children,
declared_count)``: rows may repeat, a node may sit under two parents, and ``has_children`` false
means leaf whatever the rows say. A walk is a level-by-level frontier join: each level is one
shuffle join of the previous level's expandable rows to the rows whose parent they are, so the
number of jobs grows with the depth of the tree (a handful of levels), never with its size.
Each level is persisted, and every few levels checkpointed to the shared checkpoint folder, so
the lineage stays short and a lost executor recomputes one level, not the whole walk.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestframe.session import checkpoint_root

# Levels after which a walk's frontier is checkpointed, cutting its lineage.
CHECKPOINT_EVERY = 8


def _fail_on_cycle(path: Column, node: Column) -> Column:
    message = F.concat(F.lit("category cycle: id "), node, F.lit(" is reached below itself"))
    return F.when(F.array_contains(path, node), F.raise_error(message)).otherwise(F.lit(True))


def walk(rows: DataFrame, starts: DataFrame, *, labels: bool = False) -> DataFrame:
    """Every row reached from ``starts`` (column ``start``), once per path, with its depth.

    Level 1 is every row whose ``parent`` equals a start; level d+1 is, for each level-d row
    with ``has_children`` true, every row whose ``parent`` equals its id. Output keeps the
    row's columns and adds ``start``, ``depth`` and ``id_path`` (ids from level 1 down to the
    row); with ``labels``, also ``label_path``. A row whose id is already on its own path
    (the start included) fails the job, as the walk would never end.
    """
    spark = rows.sparkSession
    cols = rows.columns
    # Every level joins against the same rows, so they are computed once and kept.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    level = (starts.select(F.col("start").alias("_s")).join(
        rows, F.col("parent") == F.col("_s"))
        .select(*cols, F.col("_s").alias("start"), F.lit(1).alias("depth"),
                F.array(F.col("id")).alias("id_path"),
                *([F.array(F.coalesce(F.col("label"), F.lit(""))).alias("label_path")]
                  if labels else [])))
    level = level.where(_fail_on_cycle(F.array(F.col("start")), F.col("id")))
    level = level.persist(StorageLevel.MEMORY_AND_DISK)
    levels = []
    depth = 1
    # count() materialises the whole level in the cache (and runs the cycle check), so the
    # next level reads it from there instead of recomputing its lineage.
    while level.count() > 0:
        levels.append(level)
        expand = level.where("has_children").select(
            F.col("id").alias("_p"), "start", "depth", "id_path",
            *(["label_path"] if labels else []))
        nxt = expand.join(rows, F.col("parent") == F.col("_p")).select(
            *cols, "start", (F.col("depth") + 1).alias("depth"),
            F.array_append("id_path", F.col("id")).alias("id_path"),
            *([F.array_append("label_path", F.coalesce(F.col("label"), F.lit("")))
               .alias("label_path")] if labels else []),
            F.array_prepend("id_path", F.col("start")).alias("_seen"))
        nxt = nxt.where(_fail_on_cycle(F.col("_seen"), F.col("id"))).drop("_seen")
        depth += 1
        if depth % CHECKPOINT_EVERY == 0:
            checkpoint_root(spark)
            nxt = nxt.checkpoint(eager=True)
        else:
            nxt = nxt.persist(StorageLevel.MEMORY_AND_DISK)
        level = nxt
    if not levels:
        return level
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def starts_of(spark, ids: list[str]) -> DataFrame:
    """A one-column ``start`` DataFrame of the given ids (a parameter, never data)."""
    return spark.createDataFrame([(i,) for i in ids], "start string")


def walk_tree(categories: DataFrame, root: str = "0") -> DataFrame:
    """Every stored category below ``root``, once per path, with its depth."""
    reached = walk(categories, starts_of(categories.sparkSession, [root]))
    return reached.select("id", "parent", "label", "has_children", "declared_count",
                          F.col("depth").cast("int").alias("depth"))


def category_paths(categories: DataFrame, root: str = "0") -> DataFrame:
    """Every reachable category with its labels and ids from the top level down."""
    reached = walk(categories, starts_of(categories.sparkSession, [root]), labels=True)
    return reached.select("id", F.col("depth").cast("int").alias("depth"),
                          F.array_join("label_path", " > ").alias("path"),
                          F.array_join("id_path", "/").alias("id_path"))


def tree_level_counts(categories: DataFrame, root: str = "0") -> DataFrame:
    """Reached rows, leaves and declared variables of the leaves, per depth."""
    reached = walk(categories, starts_of(categories.sparkSession, [root]))
    leaf = ~F.col("has_children")
    return (reached.groupBy(F.col("depth").cast("int").alias("depth"))
            .agg(F.count(F.lit(1)).alias("n_nodes"),
                 F.count_if(leaf).alias("n_leaves"),
                 F.coalesce(F.sum(F.when(leaf, F.coalesce("declared_count", F.lit(0)))),
                            F.lit(0)).cast("bigint").alias("declared")))


def subtree_leaves(categories: DataFrame, node: str) -> DataFrame:
    """Distinct ids of leaf rows reached from ``node``."""
    reached = walk(categories, starts_of(categories.sparkSession, [node]))
    return reached.where(~F.col("has_children")).select("id").distinct()


def subtree_variables(categories: DataFrame, varnames: DataFrame, node: str) -> DataFrame:
    """Every stored variable under ``node``, once per stored row."""
    leaves = subtree_leaves(categories, node).withColumnRenamed("id", "category")
    return varnames.join(leaves, "category", "left_semi").select(
        "rnum", "qname", "category", "title", "year")


def orphan_categories(categories: DataFrame, root: str = "0") -> DataFrame:
    """Rows whose parent is neither the root nor any stored id."""
    ids = categories.select(F.col("id").alias("parent")).distinct()
    return (categories.where(F.col("parent") != root)
            .join(ids, "parent", "left_anti").select("id", "parent", "label"))


def leaf_flag_conflicts(categories: DataFrame) -> DataFrame:
    """Ids flagged as leaves that have child rows, or flagged as inner with none."""
    flags = categories.groupBy("id").agg(F.bool_or("has_children").alias("has_children"))
    kids = (categories.select("parent", "id").distinct()
            .groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children")))
    j = flags.join(kids, "id", "left").select(
        "id", "has_children", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"))
    return j.where((~F.col("has_children") & (F.col("n_children") > 0))
                   | (F.col("has_children") & (F.col("n_children") == 0)))


def _edges(categories: DataFrame) -> DataFrame:
    return categories.select("parent", "id").distinct()


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _sum_upwards(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``total`` to its parent's, from the bottom up: ``id, total, unsettled``.

    A node is settled in the step after its last child, so the table keeps one row per node and
    the steps number the height of the tree. Nodes with several parents pass nothing on. What
    is still ``unsettled`` at the end lies on a cycle or above one.
    """
    parents = edges.groupBy("id").agg((F.count(F.lit(1)) == 1).alias("only_parent"))
    up = _kept(edges.join(parents, "id"))
    children = edges.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("unsettled"))
    state = _kept(nodes.join(children, "id", "left").select(
        "id", "total", F.coalesce("unsettled", F.lit(0)).alias("unsettled"),
        F.lit(True).alias("changed")))
    while not (settled := state.where("changed and unsettled = 0")).isEmpty():
        given = settled.join(up, "id").groupBy(F.col("parent").alias("id")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("only_parent"), F.col("total"))).alias("more"))
        state = _kept(state.join(given, "id", "left").select(
            "id", (F.col("total") + F.coalesce("more", F.lit(0))).alias("total"),
            (F.col("unsettled") - F.coalesce("n", F.lit(0))).alias("unsettled"),
            F.col("n").isNotNull().alias("changed")))
    return state


def _ancestors(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(anc, id)`` for every node above each of ``ids``, once however many paths lead there."""
    step = _kept(edges.join(ids, "id", "left_semi").select(F.col("parent").alias("anc"), "id"))
    found = step
    above = edges.select(F.col("id").alias("anc"), F.col("parent").alias("next"))
    while not step.isEmpty():
        step = _kept(step.join(above, "anc").select(F.col("next").alias("anc"), "id").distinct())
        found = found.union(step)
    return found.distinct()


def rollup_counts(categories: DataFrame, varnames: DataFrame,
                  limit: int = 5000) -> DataFrame:
    """Stored variables under each node next to its declared count, with over-limit leaves.

    Sums flow from child to parent. A node with several parents would be counted once per path
    that way, so it passes nothing on; its sum is added once to each node above it instead.
    """
    edges = _kept(_edges(categories))
    per_category = varnames.groupBy(F.col("category").alias("id")).agg(
        F.count(F.lit(1)).alias("n"))
    nodes = categories.select("id").distinct().join(per_category, "id", "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("total"))
    sums = _sum_upwards(nodes, edges)
    if not sums.where("unsettled > 0").isEmpty():
        raise ValueError(f"category cycle through id {category_cycles(categories).first().id}")

    shared = edges.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    from_shared = (_ancestors(shared, edges).join(sums, "id")
                   .groupBy(F.col("anc").alias("id")).agg(F.sum("total").alias("shared_total")))
    facts = categories.groupBy("id").agg(
        F.max("declared_count").alias("declared_count"),
        F.bool_or(~F.col("has_children") & (F.col("declared_count") > limit)).alias("over"))
    return (facts.join(sums, "id").join(from_shared, "id", "left")
            .select("id", "declared_count",
                    (F.col("total") + F.coalesce("shared_total", F.lit(0))).alias("loaded_count"),
                    F.coalesce("over", F.lit(False)).alias("over_limit")))


def _trim(edges: DataFrame) -> DataFrame:
    """Drop nodes that nothing leads to or that lead nowhere, until only others are left."""
    edges = _kept(edges)
    before = edges.count()
    while True:
        sources = edges.select(F.col("src").alias("dst")).distinct()
        targets = edges.select(F.col("dst").alias("src")).distinct()
        edges = _kept(edges.join(targets, "src", "left_semi").join(sources, "dst", "left_semi")
                      .select("src", "dst"))
        after = edges.count()
        if after == before:
            return edges
        before = after


def _lowest_source(edges: DataFrame) -> DataFrame:
    """``id, low``: for each node the smallest id among itself and the nodes that reach it."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    state = _kept(nodes.select("id", F.col("id").alias("low"), F.lit(True).alias("changed")))
    while not (changed := state.where("changed")).isEmpty():
        given = changed.join(edges, F.col("id") == F.col("src")).groupBy(
            F.col("dst").alias("id")).agg(F.min("low").alias("given"))
        state = _kept(state.join(given, "id", "left").select(
            "id", F.least("low", "given").alias("low"),
            F.coalesce(F.col("given") < F.col("low"), F.lit(False)).alias("changed")))
    return state.select("id", "low")


def category_cycles(categories: DataFrame) -> DataFrame:
    """Distinct ids that can reach themselves along parent-to-id edges.

    Nodes that cannot lie on a cycle are trimmed off first, which leaves nothing of a sound
    tree. In the rest, every node learns the smallest id that reaches it. The nodes that also
    reach that id form a strongly connected part with it; its inner edges lie on cycles. The
    parts found are taken out, and the search goes on. Every table has one row per node or edge.
    """
    edges = _trim(_edges(categories).select(F.col("parent").alias("src"), F.col("id").alias("dst")))
    found = edges.select(F.col("dst").alias("id")).limit(0)
    while not edges.isEmpty():
        low = _lowest_source(edges)
        inner = _kept(edges.join(low.toDF("src", "low"), "src").join(low.toDF("dst", "low"), ["dst", "low"]))
        step = part = _kept(low.where("id = low").select("id"))
        while not step.isEmpty():
            step = _kept(inner.join(step.toDF("dst"), "dst", "left_semi").select(F.col("src").alias("id"))
                         .distinct().join(part, "id", "left_anti"))
            part = _kept(part.union(step))
        found = _kept(found.union(
            inner.join(part.toDF("src"), "src", "left_semi").join(part.toDF("dst"), "dst", "left_semi")
            .select(F.col("dst").alias("id")).distinct()))
        edges = _trim(edges.join(part.toDF("src"), "src", "left_anti")
                      .join(part.toDF("dst"), "dst", "left_anti").select("src", "dst"))
    return found


def catalogue_coverage(categories: DataFrame, varnames: DataFrame, root: str = "0") -> DataFrame:
    """Load progress per top-level topic: leaves, loaded and pending, declared and stored."""
    topics = (categories.where(F.col("parent") == root).groupBy("id")
              .agg(F.min("label").alias("label")))
    reached = walk(categories, topics.select(F.col("id").alias("start")))
    leaves = (reached.where(~F.col("has_children")).select("start", "id").distinct())
    declared = (categories.where(~F.col("has_children")).groupBy("id")
                .agg(F.max("declared_count").alias("dc")))
    stored = varnames.groupBy(F.col("category").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    per_leaf = leaves.join(declared, "id", "left").join(stored, "id", "left")
    agg = per_leaf.groupBy("start").agg(
        F.count(F.lit(1)).alias("n_leaves"),
        F.count_if(F.col("n").isNotNull()).alias("n_loaded"),
        F.sum(F.coalesce("dc", F.lit(0))).alias("declared"),
        F.sum(F.coalesce("n", F.lit(0))).alias("stored"))
    return (topics.join(agg.withColumnRenamed("start", "id"), "id", "left")
            .select("id", "label",
                    F.coalesce("n_leaves", F.lit(0)).cast("bigint").alias("n_leaves"),
                    F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("n_loaded"),
                    (F.coalesce("n_leaves", F.lit(0)) - F.coalesce("n_loaded", F.lit(0)))
                    .cast("bigint").alias("n_pending"),
                    F.coalesce("declared", F.lit(0)).cast("bigint").alias("declared"),
                    F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored")))


def topic_variables(categories: DataFrame, varnames: DataFrame, root: str = "0") -> DataFrame:
    """Stored variable rows under each top-level topic, once per topic and stored row."""
    topics = categories.where(F.col("parent") == root).select(
        F.col("id").alias("start")).distinct()
    reached = walk(categories, topics)
    leaves = (reached.where(~F.col("has_children"))
              .select(F.col("start").alias("topic"), F.col("id").alias("category")).distinct())
    return varnames.join(leaves, "category").select(
        "topic", "rnum", "qname", "category", "title", "year")


def topic_leaves(categories: DataFrame, root: str = "0") -> DataFrame:
    """``topic, category``: the leaves below each top-level topic, or the topic if it is one itself."""
    topics = categories.where(F.col("parent") == root)
    reached = walk(categories, topics.select(F.col("id").alias("start")).distinct())
    return reached.where(~F.col("has_children")).select("start", "id").union(
        topics.where(~F.col("has_children")).select("id", "id")).distinct().toDF("topic", "category")


def variables_by_topic_year(categories: DataFrame, varnames: DataFrame, root: str = "0") -> DataFrame:
    """Distinct variables by topic and year, by each alone, and in all, with flags that mark totals.

    Stored rows outside every topic count under a null topic, which a total's null is not.
    """
    rows = varnames.join(topic_leaves(categories, root), "category", "left")
    sets = [[F.col("topic"), F.col("year")], [F.col("topic")], [F.col("year")], []]
    totals = rows.groupingSets(sets, "topic", "year").agg(
        (F.grouping("topic") == 1).alias("all_topics"), (F.grouping("year") == 1).alias("all_years"),
        F.count_distinct("rnum").alias("n_variables"), F.count(F.lit(1)).alias("n_rows"))
    return totals.where("n_rows > 0").select("topic", "year", "all_topics", "all_years", "n_variables")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the stored tables as views), used by the tests. The recursive
# walks stop at 64 levels instead of failing on a cycle.

_WALK_FROM_ROOT = """
WITH RECURSIVE w(id, parent, label, has_children, declared_count, depth, path, id_path) AS (
  SELECT id, parent, label, has_children, declared_count, 1,
         coalesce(label, ''), id
  FROM categories WHERE parent = '0'
  UNION ALL
  SELECT c.id, c.parent, c.label, c.has_children, c.declared_count, w.depth + 1,
         w.path || ' > ' || coalesce(c.label, ''), w.id_path || '/' || c.id
  FROM w JOIN categories c ON c.parent = w.id
  WHERE w.has_children AND w.depth < 64)
"""

WALK_TREE_SQL = _WALK_FROM_ROOT + """
SELECT id, parent, label, has_children, declared_count, depth FROM w
"""

CATEGORY_PATHS_SQL = _WALK_FROM_ROOT + "SELECT id, depth, path, id_path FROM w"

TREE_LEVEL_COUNTS_SQL = _WALK_FROM_ROOT + """
SELECT depth, count(*) AS n_nodes, count(*) FILTER (WHERE NOT has_children) AS n_leaves,
       coalesce(sum(CASE WHEN NOT has_children THEN coalesce(declared_count, 0) END), 0)
         AS declared
FROM w GROUP BY depth
"""

_WALK_FROM_NODE = """
WITH RECURSIVE w(id, has_children, depth) AS (
  SELECT id, has_children, 1 FROM categories WHERE parent = '70002'
  UNION ALL
  SELECT c.id, c.has_children, w.depth + 1 FROM w JOIN categories c ON c.parent = w.id
  WHERE w.has_children AND w.depth < 64),
leaves AS (SELECT DISTINCT id FROM w WHERE NOT has_children)
"""

SUBTREE_VARIABLES_SQL = _WALK_FROM_NODE + """
SELECT rnum, qname, category, title, year FROM varnames
WHERE category IN (SELECT id FROM leaves)
"""

SUBTREE_TAGSETS_SQL = _WALK_FROM_NODE + """
, r AS (SELECT row_number() OVER (ORDER BY rnum) - 1 AS rank, replace(rnum, '.', '') AS tag
        FROM varnames WHERE category IN (SELECT id FROM leaves))
SELECT rank // 5000 AS batch, CAST(rank % 5000 AS INTEGER) AS pos, tag FROM r
"""

ORPHAN_CATEGORIES_SQL = """
SELECT id, parent, label FROM categories
WHERE parent <> '0' AND parent NOT IN (SELECT id FROM categories)
"""

LEAF_FLAG_CONFLICTS_SQL = """
WITH f AS (SELECT id, bool_or(has_children) AS hc FROM categories GROUP BY id),
     k AS (SELECT parent, count(DISTINCT id) AS n FROM categories GROUP BY parent)
SELECT f.id, f.hc AS has_children, coalesce(k.n, 0) AS n_children
FROM f LEFT JOIN k ON k.parent = f.id
WHERE (NOT f.hc AND coalesce(k.n, 0) > 0) OR (f.hc AND coalesce(k.n, 0) = 0)
"""

ROLLUP_COUNTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent, id FROM categories),
r(anc, descendant) AS (
  SELECT DISTINCT id, id FROM categories
  UNION
  SELECT e.parent, r.descendant FROM r JOIN e ON e.id = r.anc),
v AS (SELECT category, count(*) AS n FROM varnames GROUP BY category),
n AS (SELECT id, max(declared_count) AS declared_count,
             coalesce(bool_or(NOT has_children AND declared_count > 5000), false) AS over_limit
      FROM categories GROUP BY id)
SELECT n.id, n.declared_count, coalesce(sum(v.n), 0) AS loaded_count, n.over_limit
FROM n LEFT JOIN r ON r.anc = n.id LEFT JOIN v ON v.category = r.descendant
GROUP BY n.id, n.declared_count, n.over_limit
"""

CATEGORY_CYCLES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent AS src, id AS dst FROM categories),
r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON e.src = r.dst)
SELECT DISTINCT src AS id FROM r WHERE src = dst
"""

CATALOGUE_COVERAGE_SQL = """
WITH RECURSIVE t AS (SELECT id, min(label) AS label FROM categories WHERE parent = '0'
                     GROUP BY id),
w(start, id, has_children, depth) AS (
  SELECT t.id, c.id, c.has_children, 1 FROM t JOIN categories c ON c.parent = t.id
  UNION ALL
  SELECT w.start, c.id, c.has_children, w.depth + 1 FROM w JOIN categories c ON c.parent = w.id
  WHERE w.has_children AND w.depth < 64),
leaves AS (SELECT DISTINCT start, id FROM w WHERE NOT has_children),
d AS (SELECT id, max(declared_count) AS dc FROM categories WHERE NOT has_children GROUP BY id),
v AS (SELECT category, count(*) AS n FROM varnames GROUP BY category),
agg AS (SELECT l.start, count(*) AS n_leaves, count(v.n) AS n_loaded,
               sum(coalesce(d.dc, 0)) AS declared, sum(coalesce(v.n, 0)) AS stored
        FROM leaves l LEFT JOIN d ON d.id = l.id LEFT JOIN v ON v.category = l.id
        GROUP BY l.start)
SELECT t.id, t.label, coalesce(agg.n_leaves, 0) AS n_leaves, coalesce(agg.n_loaded, 0) AS n_loaded,
       coalesce(agg.n_leaves, 0) - coalesce(agg.n_loaded, 0) AS n_pending,
       coalesce(agg.declared, 0) AS declared, coalesce(agg.stored, 0) AS stored
FROM t LEFT JOIN agg ON agg.start = t.id
"""

VARIABLES_BY_TOPIC_YEAR_SQL = """
WITH RECURSIVE w(start, id, has_children, depth) AS (
  SELECT id, id, has_children, 0 FROM categories WHERE parent = '0'
  UNION ALL
  SELECT w.start, c.id, c.has_children, w.depth + 1 FROM w JOIN categories c ON c.parent = w.id
  WHERE w.depth < 64 AND (w.has_children OR w.depth = 0)),
leaves AS (SELECT DISTINCT start AS topic, id FROM w WHERE NOT has_children),
v AS (SELECT l.topic, v.year, v.rnum FROM varnames v LEFT JOIN leaves l ON l.id = v.category)
SELECT topic, year, false AS all_topics, false AS all_years, count(DISTINCT rnum) AS n_variables
FROM v GROUP BY topic, year
UNION ALL SELECT topic, NULL, false, true, count(DISTINCT rnum) FROM v GROUP BY topic
UNION ALL SELECT NULL, year, true, false, count(DISTINCT rnum) FROM v GROUP BY year
UNION ALL SELECT NULL, NULL, true, true, count(DISTINCT rnum) FROM v HAVING count(*) > 0
"""
