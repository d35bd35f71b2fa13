"""The request server: statuses against a brute-force version, restarts and replays."""

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from encore.operators.model import FactorModel
from encore.streaming.server import ModelVersion, RequestServer, ServeSettings, request_stream, run_until_caught_up
from fixtures import REQUEST_EVENTS, java_hash, request_rows

USERS = [f"u{i}" for i in range(12)]
ARTISTS = [f"a{i}" for i in range(15)]


def request_lines(n, seed=7):
    """Random listen-request lines made up for the tests, with some deliberately malformed ones."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        roll = rng.random()
        if roll < 0.08:
            out.append(rng.choice(["", "u1::x::y", "::x::y::a1", "u2::x::y:: ", "u3::x::y::a2::extra"]))
        else:
            user = rng.choice(USERS)
            out.append(f"{' ' if rng.random() < 0.1 else ''}{user}::dev::123::{rng.choice(ARTISTS)}")
    return out


def expected_statuses(lines, batch_size, threshold, known):
    per_epoch = math.ceil(threshold / batch_size)
    seen, out = set(), {}
    for i, line in enumerate(lines):
        f = line.split("::")
        while f and f[-1] == "":
            f.pop()
        user = f[0].strip() if f else ""
        artist = f[3].strip() if len(f) >= 4 else ""
        epoch = (i // batch_size) // per_epoch
        if len(f) < 4 or not user or not artist:
            out[i] = (epoch, "rejected")
        elif (epoch, user) in seen:
            out[i] = (epoch, "repeat")
        else:
            seen.add((epoch, user))
            out[i] = (epoch, "served" if java_hash(user) in known else "unknown")
    return out


@pytest.fixture(scope="module")
def model_version(spark):
    rng = random.Random(1)
    known = {java_hash(u) for u in USERS[:8]}
    users = spark.createDataFrame([(h, [rng.random(), rng.random()]) for h in known], "id int, features array<float>")
    items = spark.createDataFrame([(java_hash(a), [rng.random(), rng.random()]) for a in ARTISTS],
                                  "id int, features array<float>")
    plays = spark.createDataFrame([(u, a, 3) for u in USERS[:8] for a in ARTISTS[:4]] + [("u11", a, 1) for a in ARTISTS],
                                  "user_name string, artist_name string, plays bigint")
    return ModelVersion.from_plays(plays, FactorModel(users, items, 2)), known


def write_request_files(spark, folder, rows, parts):
    """Write request rows as `parts` Parquet files named in arrival order."""
    size = math.ceil(len(rows) / parts)
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        stage = tempfile.mkdtemp(prefix="encore-req-")
        spark.createDataFrame(chunk, REQUEST_EVENTS).coalesce(1).write.parquet(stage, mode="overwrite")
        (name,) = [n for n in os.listdir(stage) if n.endswith(".parquet")]
        os.replace(os.path.join(stage, name), os.path.join(folder, f"requests-{p:03d}.parquet"))


def log_rows(server, spark):
    return sorted((r.request_id, r.epoch, r.batch_id, r.status) for r in server.log(spark).collect())


def test_statuses_match_brute_force_across_micro_batches(spark, model_version, tmp_dir):
    version, known = model_version
    lines = request_lines(230)
    rows = request_rows(lines)
    rows += [rows[40], rows[41]]  # copies delivered again later
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    write_request_files(spark, folder, rows, 3)
    server = RequestServer(os.path.join(tmp_dir, "state"), ServeSettings(batch_size=20, threshold=50), version)
    server.initialize()
    run_until_caught_up(request_stream(spark, folder), server, os.path.join(tmp_dir, "ckpt"))
    want = expected_statuses(lines, 20, 50, known)
    got = {r[0]: (r[1], r[3]) for r in log_rows(server, spark)}
    assert got == want
    assert all(r[2] == r[0] // 20 for r in log_rows(server, spark))
    recs = server.recommendations(spark)
    served = {r.request_id for r in server.log(spark).where("status = 'served'").collect()}
    assert {r.request_id for r in recs.select("request_id").distinct().collect()} <= served
    assert recs.groupBy("request_id").count().where("count > 10").count() == 0


def test_restart_and_replay_leave_one_copy(spark, model_version, tmp_dir):
    version, _ = model_version
    rows = request_rows(request_lines(120, seed=3))
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    write_request_files(spark, folder, rows[:60], 1)
    settings = ServeSettings(batch_size=25, threshold=30)
    server = RequestServer(os.path.join(tmp_dir, "state"), settings, version)
    server.initialize()
    ckpt = os.path.join(tmp_dir, "ckpt")
    run_until_caught_up(request_stream(spark, folder), server, ckpt)
    first_part = log_rows(server, spark)
    # A restarted query with the same checkpoint resumes after the files it has already processed.
    stage = os.path.join(tmp_dir, "more")
    os.makedirs(stage)
    write_request_files(spark, stage, rows[60:], 1)
    os.replace(os.path.join(stage, "requests-000.parquet"), os.path.join(folder, "requests-001.parquet"))
    restarted = RequestServer(os.path.join(tmp_dir, "state"), settings, version)
    run_until_caught_up(request_stream(spark, folder), restarted, ckpt)
    after = log_rows(restarted, spark)
    assert after[:len(first_part)] == first_part and len(after) == 120

    # Replaying a committed micro-batch changes nothing, also for a plain reader of the files.
    batch0 = spark.read.parquet(os.path.join(folder, "requests-000.parquet"))
    restarted.process(batch0, 0)
    assert log_rows(restarted, spark) == after
    assert spark.read.parquet(restarted.log_path).count() == len(after)
    cells_before = restarted.cells.current(spark).count()
    assert cells_before > 0

    single = RequestServer(os.path.join(tmp_dir, "single"), settings, version)
    single.initialize()
    run_until_caught_up(request_stream(spark, folder, files_per_trigger=2), single, os.path.join(tmp_dir, "ck2"))
    assert log_rows(single, spark) == after
    assert single.cells.current(spark).count() == cells_before


def test_the_log_has_one_partition_per_epoch_and_batch(spark, model_version, tmp_dir):
    version, known = model_version
    lines = request_lines(70, seed=8)
    rows = request_rows(lines)
    server = RequestServer(os.path.join(tmp_dir, "state"), ServeSettings(batch_size=10, threshold=20), version)
    server.initialize()
    server.process(spark.createDataFrame(rows[:25], REQUEST_EVENTS), 0)

    def files():
        return {os.path.join(d, f)[len(server.log_path) + 1:] for d, _, names in os.walk(server.log_path) for f in names
                if f.endswith(".parquet")}

    before = files()
    assert {f.rpartition("/unit=")[0] for f in before} == {f"epoch={b // 2}/batch_id={b}" for b in range(3)}
    # A micro-batch that fails before its commit record is done again in its own partitions, and others are left alone.
    commit, server.commits.commit = server.commits.commit, lambda *args, **extra: 1 / 0
    with pytest.raises(ZeroDivisionError):
        server.process(spark.createDataFrame(rows[25:], REQUEST_EVENTS), 1)
    failed = files() - before
    server.commits.commit = commit
    server.process(spark.createDataFrame(rows[25:], REQUEST_EVENTS), 1)
    after = files()
    assert before < after and not failed & after
    assert {f.rpartition("/unit=")[0] for f in after} == {f"epoch={b // 2}/batch_id={b}" for b in range(7)}
    assert spark.read.parquet(server.log_path).count() == 70
    assert {r[0]: (r[1], r[3]) for r in log_rows(server, spark)} == expected_statuses(lines, 10, 20, known)

    # The outcomes were counted while the log was written.
    counts = server.commits.records(spark).where("unit >= 0").agg(*[F.sum(f"n_{s}") for s in ("served", "repeat", "rejected")]).first()
    want = [status for _, status in expected_statuses(lines, 10, 20, known).values()]
    assert list(counts) == [want.count(s) for s in ("served", "repeat", "rejected")]


def test_a_long_history_is_written_by_many_tasks_or_in_few_files(spark, model_version, tmp_dir, monkeypatch):
    from encore.streaming import server as serving

    version, known = model_version
    monkeypatch.setattr(serving, "SMALL_BATCH", 50)
    lines = request_lines(400, seed=6)
    rows = spark.createDataFrame(request_rows(lines), REQUEST_EVENTS)

    def files(folder):
        return [os.path.join(d, f)[len(folder) + 1:] for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]

    for by_batch in (True, False):
        server = RequestServer(os.path.join(tmp_dir, str(by_batch)), ServeSettings(batch_size=10, threshold=10, log_by_batch=by_batch), version)
        server.initialize()
        server.process(rows.where("request_id < 395"), 0)
        server.process(rows.where("request_id >= 395"), 1)
        assert {r[0]: (r[1], r[3]) for r in log_rows(server, spark)} == expected_statuses(lines, 10, 10, known)
        for folder in (server.recs_path, server.cells.data_path, *([] if by_batch else [server.log_path])):
            assert {f.partition("/attempt=")[0] for f in files(folder)} <= {"version=0/unit=0", "version=0/unit=1"}
        if by_batch:
            names = [os.path.basename(f) for f in files(server.log_path)]
            assert len(names) == 41 and len({name[:10] for name in names}) > 1


def test_refresh_merges_each_complete_epoch_once(spark, model_version, tmp_dir):
    version, _ = model_version
    lines = request_lines(50, seed=11)
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    write_request_files(spark, folder, request_rows(lines), 2)
    server = RequestServer(os.path.join(tmp_dir, "state"), ServeSettings(batch_size=10, threshold=20, refresh=True),
                           version)
    server.initialize()
    run_until_caught_up(request_stream(spark, folder), server, os.path.join(tmp_dir, "ckpt"))
    assert server.versions.committed(spark) == [1, 2]
    valid = server.log(spark).where((F.col("status") != "rejected") & (F.col("epoch") < 2)).count()
    total = server.latest_plays(spark).agg(F.sum("plays")).first()[0]
    assert total == 8 * 4 * 3 + len(ARTISTS) + valid


def test_request_ingest_restart_has_no_loss_or_repeats(spark, tmp_dir):
    from encore.streaming.server import ingest_request_stream

    rows = request_rows(request_lines(80, seed=9))
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    write_request_files(spark, folder, rows[:50], 1)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    ingest_request_stream(request_stream(spark, folder), out, ckpt)
    # The second file repeats some requests of the first (a copy delivered again) and adds new ones.
    stage = os.path.join(tmp_dir, "more")
    os.makedirs(stage)
    write_request_files(spark, stage, rows[40:], 1)
    os.replace(os.path.join(stage, "requests-000.parquet"), os.path.join(folder, "requests-001.parquet"))
    ingest_request_stream(request_stream(spark, folder), out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == 80 and got.select("request_id").distinct().count() == 80


def test_plain_request_lines_are_numbered_in_arrival_order(spark, model_version, tmp_dir):
    from encore.streaming.server import line_request_stream

    version, known = model_version
    lines = request_lines(45, seed=4)
    folder = os.path.join(tmp_dir, "lines")
    os.makedirs(folder)
    for part, chunk in enumerate([lines[:20], lines[20:]]):
        path = os.path.join(folder, f"requests-{part:03d}.txt")
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(chunk) + "\n")
        os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))  # the second file arrives later
    server = RequestServer(os.path.join(tmp_dir, "state"), ServeSettings(batch_size=10, threshold=20), version)
    server.initialize()
    run_until_caught_up(line_request_stream(spark, folder), server, os.path.join(tmp_dir, "ckpt"))
    got = {r[0]: (r[1], r[3]) for r in log_rows(server, spark)}
    assert got == expected_statuses(lines, 10, 20, known)


def test_an_empty_stream_and_one_below_an_epoch(spark, model_version, tmp_dir):
    version, _ = model_version
    settings = ServeSettings(batch_size=100, threshold=5, refresh=True)
    server = RequestServer(os.path.join(tmp_dir, "state"), settings, version)
    server.initialize()
    server.process(spark.createDataFrame([], REQUEST_EVENTS), 0)
    assert server.log(spark).count() == 0 and server.recommendations(spark).count() == 0
    assert dict(server.log(spark).dtypes)["epoch"] == dict(server.log(spark).dtypes)["batch_id"] == "bigint"
    server.process(spark.createDataFrame(request_rows(request_lines(30)), REQUEST_EVENTS), 1)
    assert dict(server.log(spark).dtypes)["epoch"] == "bigint" and server.published(spark).count() == 0
    plays = server.latest_plays(spark)
    assert plays.count() == plays.select("user_name", "artist_name").distinct().count() == 8 * 4 + len(ARTISTS)


def test_a_late_micro_batch_reads_only_the_open_epoch(spark, model_version, tmp_dir):
    version, _ = model_version
    server = RequestServer(os.path.join(tmp_dir, "state"), ServeSettings(batch_size=10, threshold=10, recommend=False), version)
    server.initialize()
    requests = request_rows(request_lines(75, seed=2))
    for unit in range(5):
        server.process(spark.createDataFrame(requests[unit * 15:(unit + 1) * 15], REQUEST_EVENTS), unit)
    assert len(server.progress(spark).parts) == 1
    fresh = RequestServer(server.root, server.settings, version).progress(spark)
    assert fresh == server.progress(spark) and fresh.next_ordinal == 75
