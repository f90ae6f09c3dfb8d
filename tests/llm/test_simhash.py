import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from harvestframe.llm import simhash
from harvestframe.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest position that each fingerprint reaches over links of at most four bits."""
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprints_match_the_plain_rule():
    texts = [None, "", " \n", "One", "ÄRGER und Zorn", "a b c d", "The cat\tsat on\x0bthe mat",
             "x y z", "same words " * 500, "Repeats, repeats. " * 3]
    for text in texts:
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_shards_find_every_link():
    draw = random.Random(5)
    points = [draw.getrandbits(64) for _ in range(1500)]
    points += [p ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(1, 7))})
               for p in points[:900]]
    points += [points[0] ^ sum({1 << draw.randrange(64) for _ in range(4)}) for _ in range(400)]
    points = np.array(sorted(set(points)), np.uint64)
    want = plain_groups([int(p) for p in points])
    nodes = simhash.plan_shards(points[::5], 4)
    links = simhash.Links(len(points))
    for _, where, home in simhash.deal(points, nodes, 4, 4):
        order = np.argsort(~home, kind="stable")
        where = where[order]
        links.add(where, where[simhash.link_near(points[where], int(home.sum()))])
    assert links.settle().tolist() == want


def test_groups_of_documents(documents):
    draw = random.Random(1)
    words = ["ship", "rope", "mast", "tide", "wind", "crew", "deck", "sail", "port", "buoy"]
    texts = [" ".join(draw.choices(words, k=300)) for _ in range(10)]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    rows += [(200 + i, t + " harbour") for i, t in enumerate(texts)]
    rows += [(7, None), (8, ""), (9, "  "), (9, "  "), (None, texts[0]), (300, texts[1])]
    table = documents(*rows).withColumns({"fingerprint": F.lit("x"), "root": F.lit(1)})
    out = simhash.near_groups(table).collect()
    assert len(out) == len(rows)
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    roots = plain_groups([plain_fingerprint(t) for _, t in ordered])
    want = sorted(((i, ordered[r][0]) for (i, _), r in zip(ordered, roots, strict=True)), key=str)
    assert sorted(((r.doc_id, r.component_id) for r in out), key=str) == want
    kept = simhash.keep_one_per_group(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in want})


def test_unlike_texts_under_one_id_both_stay(documents):
    rows = [(1, "a short note about ships in the old harbour"), (1, "quite other words on bread and butter")]
    assert simhash.keep_one_per_group(documents(*rows)).count() == 2


def test_empty_table(documents):
    assert simhash.near_groups(documents()).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 300)] + [(9, 9)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in out} == {
        **{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(200, 300)}, 5: 5}
    assert len(out) == 162
