"""Round trips and randomised comparisons with plain-Python rules."""

import datetime as dt
import random

from pyspark.sql import functions as F

from harvestframe.functions import columns as C
from harvestframe.operators import tagsets as G
import plain_survey_rules as B


def test_written_bodies_read_back_as_the_ranked_tags(spark):
    rng = random.Random(7)
    rnums = [f"{rng.choice('ABZ')}{rng.randint(0, 99999):05d}.{rng.randint(0, 99):02d}"
             for _ in range(12_345)]
    var = spark.createDataFrame([(r, "q", "c", None, None) for r in rnums],
                                "rnum string, qname string, category string, title string, "
                                "year string").repartition(7)
    bodies = G.tagset_bodies(G.assign_batches(G.ordered_tags(var), 5000))
    files = bodies.select(F.col("file_name").alias("path"), "body",
                          F.lit(dt.datetime(2014, 1, 1)).cast("timestamp_ntz")
                          .alias("written_at"))
    back = G.read_tagsets(files).collect()
    by_file = {}
    for r in back:
        by_file.setdefault(r.path, []).append((r.pos, r.tag))
    tags = [t for name in sorted(by_file, key=lambda p: int(p.split("-")[1].split(".")[0]))
            for _, t in sorted(by_file[name])]
    assert tags == [r.replace(".", "") for r in sorted(rnums)]
    assert [len(by_file[p]) for p in sorted(by_file)] == [5000, 5000, 2345]


def test_link_resolution_matches_path_normalisation(spark):
    rng = random.Random(11)
    segs = ["..", ".", "", "downloads", "J1", "a.zip", "x"]
    links = ["/".join(rng.choice(segs) for _ in range(rng.randint(1, 7))) for _ in range(300)]
    df = spark.createDataFrame([(link,) for link in links], "link string")
    got = [r[0] for r in df.select(C.absolute_link("link")).collect()]
    assert got == [B.absolute(link) for link in links]
