import random
import zlib

from harvestframe.llm import sharding


def test_shards_are_even_and_match_the_mixture(documents, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 50)
    draw = random.Random(1)
    rows = [(i, f"text {i}é", draw.choice(["a"] * 6 + ["b", "c", None])) for i in range(1003)]
    rows += [(5, None, "a"), (5, None, "a"), (None, "", "b"), (6, "x" * 50_000, "c")]
    out = sharding.interleave(documents(*rows), shards=8).collect()
    by_shard, sources = {}, {r[0]: r[2] for r in rows}
    for r in out:
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(8))
    sizes = [len(x) for x in by_shard.values()]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    for source in ("a", "b", "c", None):
        counts = [sum(sources[r.doc_id] == source for r in own) for own in by_shard.values()]
        assert max(counts) - min(counts) <= 3
    want = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in rows)
    assert sorted((r.size, r.text_crc32) for r in out) == want
    again = sharding.interleave(documents(*reversed(rows)), shards=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_small_tables(documents):
    assert sharding.interleave(documents()).count() == 0
    out = sharding.interleave(documents((1, "a"), (2, "b"), (3, "c"))).collect()
    assert len({r.shard for r in out}) == 3 and {r.slot for r in out} == {0}


def test_no_python_in_the_plan(documents):
    plan = sharding.interleave(documents((1, "a")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
