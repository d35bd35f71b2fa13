"""From files to splits and ratings, and starts of the service: lines and names made up for these tests."""

import os

from pyspark.sql import functions as F
from encore.operators.snapshots import SnapshotStore
from encore.plans.rebuild import nightly_rebuild
from encore.plans.splits import rate_play_folder
from fixtures import REQUEST_LOG, java_hash, write_folder


def test_a_folder_of_play_files_becomes_splits_and_ratings(spark, tmp_dir):
    folder, out = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    os.makedirs(os.path.join(folder, "deep"))
    lines = [f" u{i % 40}\tmbid\tartist {i % 97} é\t{i % 9}" for i in range(12_000)]
    for name, part in {"a.txt": lines[:7_000], "deep/b.txt": [*lines[7_000:], "u1\tx\ta\tmany", "", "u1\tx"]}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("\n".join(part) + "\n")
    rated = rate_play_folder(spark, folder, out).cache()
    sizes = {r.split: r["count"] for r in rated.groupBy("split").count().collect()}
    assert sum(sizes.values()) == 12_000
    assert all(abs(sizes[split] / 12_000 - share) < 0.01 for split, share in (("train", 0.6), ("validation", 0.2), ("test", 0.2)))
    assert sorted(os.listdir(out))[-3:] == ["split=test", "split=train", "split=validation"]
    best = rated.groupBy("split", "user_name").agg(F.max("plays").alias("m"))
    wrong = rated.join(best, ["split", "user_name"]).where(~F.col("rating").eqNullSafe(F.when(F.col("m") > 0, F.col("plays") * 10.0 / F.col("m"))))
    assert wrong.count() == 0
    assert {r.artist_id for r in rated.where("artist_name = 'artist 5 é'").select("artist_id").distinct().collect()} == {java_hash("artist 5 é")}
    again = rate_play_folder(spark, folder)
    assert again.exceptAll(rated).count() == rated.exceptAll(again).count() == 0


def test_nightly_rebuilds_take_new_lines_and_late_requests_once(spark, tmp_dir):
    def night(lines, log):
        folder = write_folder(spark, {"play_lines": ([(i, "f", line) for i, line in enumerate(lines)], "line_id bigint, file string, line string"),
                                      "request_log": ([(i, e, e, f"{u}:##:0:##:{a}:##:0:##:1") for i, (e, u, a) in enumerate(log)], REQUEST_LOG)})
        nightly_rebuild(spark, folder, root)
        store = SnapshotStore(os.path.join(root, "versions"))
        return {(r.user_name, r.artist_name): r.plays for r in store.read(store.latest(spark), "plays").collect()}

    root = os.path.join(tmp_dir, "nightly")
    lines = [f"u{i}\tx\ta{j}\t{1 + (i + j) % 3}" for i in range(4) for j in range(4)]
    log = [(0, "u0", "a0"), (1, "u0", "a0"), (1, "u9", "a1")]
    assert night(lines, log)["u0", "a0"] == 3
    assert night(lines, log)["u0", "a0"] == 3
    # A late request of the epoch that was open, a new epoch, and a new play line.
    later = night([*lines, "new\tx\ta0\t7"], [*log, (1, "u0", "a0"), (2, "u0", "a0")])
    assert later["u0", "a0"] == 5 and later["new", "a0"] == 7 and later["u9", "a1"] == 1
