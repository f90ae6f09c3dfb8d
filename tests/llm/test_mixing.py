import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestframe.llm import mixing


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        share = (total - sum(full.values())) / (sum(weight[s] for s in rest) or 1)
        over = {s: most * sizes[s] for s in rest if share * weight[s] > most * sizes[s]}
        if not over:
            return full | {s: share * weight[s] for s in rest}
        full |= over


def test_small_budgets_are_met_as_well_as_any_choice_can():
    draw = random.Random(3)
    for _ in range(100):
        lengths = draw.sample(range(1, 60), draw.randrange(1, 6))
        counts = [draw.randrange(1, 4) for _ in lengths]
        sums = {0}
        for length, count in zip(lengths, counts, strict=True):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        budget = draw.randrange(max(sums) + 1)
        take = mixing.fit_counts(np.array(lengths), np.array(counts), budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert take @ lengths == min(sums, key=lambda s: (abs(s - budget), s))


def test_a_single_long_document_is_taken_for_a_target_just_below_it():
    assert mixing.fit_counts(np.array([20_000]), np.array([1]), 19_000).tolist() == [1]
    assert mixing.fit_counts(np.array([1, 100]), np.array([1, 1]), 60).tolist() == [0, 1]


def test_large_budgets_are_met_exactly():
    draw = np.random.default_rng(0)
    lengths, counts = np.arange(1, 5000), draw.integers(1, 90, 4999)
    budget = int(lengths @ counts * 0.37)
    take = mixing.fit_counts(lengths, counts, budget)
    assert take @ lengths == budget and (take <= counts).all()


def test_mix_of_sources(documents):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(0, 30), draw.choice(["a", "b", "b", "b", "é", "Z"]))
            for i in range(600)]
    rows += [(i, "one two", None) for i in range(600, 620)] + [(700, None, "a"), (3, "w", "a"), (3, "w", "a")]
    out = mixing.mix(documents(*rows)).collect()
    assert len(out) == len(rows)
    sizes, taken = {}, {}
    source = {i: s for i, _, s in rows if i != 3}
    for _, text, s in rows:
        sizes[s] = sizes.get(s, 0) + len((text or "").split())
    targets = plain_targets(sizes)
    for r in out:
        assert 0 <= r.copies <= 3
        if r.doc_id == 3:
            continue
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s])
        taken[s] = taken.get(s, 0) + r.size * r.copies
    for s, words in taken.items():
        assert abs(words - targets[s]) <= 95  # the three rows of document 3 are left out above
    again = mixing.mix(documents(*reversed(rows))).collect()
    key = lambda r: (str(r.doc_id), r.copies)
    assert sorted(map(key, again)) == sorted(map(key, out))


def test_empty_tables(documents):
    assert mixing.mix(documents()).count() == 0
    assert [r.copies for r in mixing.mix(documents((1, None), (2, ""))).collect()] == [0, 0]
    assert mixing.mixed_documents(documents((1, None))).count() == 0


def test_mixed_documents_repeat(documents):
    table = documents(*[(i, "a b c d", "a") for i in range(2)], *[(9 + i, "x y", "b") for i in range(2)])
    out = mixing.mixed_documents(table)
    assert out.columns == table.columns
    counts = {}
    for r in out.collect():
        counts[r.source] = counts.get(r.source, 0) + r.n_chars // 2
    assert set(counts) == {"a", "b"}


def test_repeated_rows_share_their_copies(spark, documents):
    """Also when the copies don't divide by the rows."""
    rows = [(1, "one two", "a")] * 50 + [(i, "x " * 10, "b") for i in range(2, 30)] + [(99, None, "a")]
    df = documents(*rows)
    taken = {r.doc_id: r.n for r in mixing.mix(df).groupBy("doc_id").agg(F.sum("copies").alias("n")).collect()}
    found = {r.doc_id: r["count"] for r in mixing.mixed_documents(df).groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in taken.items() if n} and 0 < found[1] != 50 * (found[1] // 50)
