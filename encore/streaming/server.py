"""Serving a stream of listen requests with Structured Streaming.

Each micro-batch goes through `foreachBatch`:

1. Copies are removed: rows sharing a request id within the batch, and ids already
   logged by earlier micro-batches.
2. Requests take dense ordinals in request-id order, continuing from the number of
   requests committed before; request i belongs to serving batch i div B, and serving
   batch b to epoch b div ceil(N / B), where B is the batch size and N the refresh
   threshold. An epoch is the life of one model.
3. Within an epoch, a listener's first valid request is `served` when the epoch's model
   knows the listener and `unknown` otherwise; later ones are `repeat`; malformed
   requests are `rejected`. The request log itself is the state: earlier micro-batches'
   entries decide whether a listener was already seen in the epoch.
4. Served listeners get up to k unplayed artists, stored as score cells.
5. With refreshing on, each epoch that has all its batches is merged into the plays,
   the ratings are recomputed, the model retrained and the artist dictionary rebuilt,
   and the three are published together as the next snapshot version.

The request log has one partition per epoch and serving batch, or with `log_by_batch` off one
per model version, in files as large as a micro-batch allows. A partition for every hundred requests
suits a log that is read batch by batch; a long history is served and read faster without them. A
micro-batch writes its own part, and its commit record last, with the outcomes counted while the log
was written.
A replay of a committed micro-batch changes nothing; one that failed half-way is written anew,
and readers never see what the failed attempt left.

What the next micro-batch needs - its first ordinal, the largest request id, and who wrote
into the epoch still open - is kept between micro-batches and read from the commit records
only at a start, so the cost of serving does not grow with the history. A small micro-batch is
numbered in one task; only a large one pays for a distributed sort.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.functions import java_hash, with_ids
from encore.operators import ratings as rating_ops
from encore.operators.merge import merge_plays, sum_plays
from encore.operators.model import NUM_BLOCKS, FactorModel, train_factor_model
from encore.operators.commits import CommitLog, new_attempt, read_committed, write_attempt
from encore.operators.ordinal import with_position, with_position_of_few
from encore.operators.recommend import recommend_unheard
from encore.operators.snapshots import SnapshotStore
from encore.operators.store import CellStore
from encore.operators.topk import Catalog, prepare_catalog
from encore.session import at_once
from encore.sources.requests import REQUEST_EVENT_SCHEMA, distinct_requests, parse_requests
from encore.sources.tables import written
from encore.sources.text import rating_line
from encore.streaming.copies import first_deliveries

STATUSES = SERVED, UNKNOWN, REPEAT, REJECTED, LOGGED = "served", "unknown", "repeat", "rejected", "logged"
LOG_SCHEMA = ("request_id bigint, received_at timestamp, ordinal bigint, status string, user_name string, user_id int, "
              "artist_name string, artist_id int, line string, epoch bigint, batch_id bigint, stream_batch bigint")
RECOMMENDATION_SCHEMA = ("request_id bigint, epoch bigint, batch_id bigint, user_name string, rank int, artist_id int, "
                         "artist_name string, score double, stream_batch bigint")
VERSION_SCHEMA = ("version bigint, epoch bigint, merged_plays bigint, total_plays bigint, n_users bigint, "
                  "n_artists bigint, committed_at timestamp")
PRIOR_UNIT = -1  # the commit unit of cells written before the stream started
SMALL_BATCH = 20_000  # requests that one task may number


@dataclass(frozen=True)
class ServeSettings:
    """B requests per serving batch, refresh after N requests, k artists per list, blocks of a retrained model.

    `log_by_batch` gives each epoch and serving batch its own partition of the request log; keep it as it is for a state folder.
    """

    batch_size: int = 100
    threshold: int = 5
    k: int = 10
    refresh: bool = False
    statuses: bool = True
    recommend: bool = True
    num_blocks: int = NUM_BLOCKS
    log_by_batch: bool = True

    @property
    def batches_per_epoch(self) -> int:
        return max(1, math.ceil(self.threshold / self.batch_size))

    @property
    def requests_per_epoch(self) -> int:
        return self.batches_per_epoch * self.batch_size


def request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   files_per_trigger: int | None = 1) -> DataFrame:
    """A streaming DataFrame of request events from Parquet files arriving in `folder`.

    Files are taken `files_per_trigger` at a time in arrival order (None: all available
    files in one micro-batch, which keeps request-id order when files do not arrive in it).
    """
    reader = spark.readStream.schema(REQUEST_EVENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


@dataclass
class ModelVersion:
    """What one epoch serves with: the plays (with ids), the factor model and the artist dictionary.

    What serving looks up again and again is prepared at its first use and kept as long as the version.
    """

    plays: DataFrame
    model: FactorModel
    dictionary: DataFrame

    @cached_property
    def known(self) -> DataFrame:
        return written(self.model.user_factors.select(F.col("id").alias("user_id")).distinct(), "known_listeners")

    @cached_property
    def history(self) -> DataFrame:
        return written(rating_ops.play_history(self.plays), "history")

    @cached_property
    def names(self) -> DataFrame:
        return written(self.dictionary, "names")

    @cached_property
    def catalog(self) -> Catalog:
        return prepare_catalog(self.model.item_factors)

    @classmethod
    def from_plays(cls, plays: DataFrame, model: FactorModel) -> "ModelVersion":
        """A version over `user_name, artist_name, plays` rows; ids and dictionary are derived."""
        if "user_id" not in plays.columns:
            plays = with_ids(plays.select("user_name", "artist_name", "plays"))
        return cls(plays, model, rating_ops.artist_dictionary(plays))


def line_request_stream(spark: SparkSession, folder: str | None = None, host: str | None = None,
                        port: int | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """Plain request lines (`user::device::millis::artist`) as a request stream without ids.

    Lines come from text files arriving in `folder`, or from a socket (`host`, `port`)
    when a request server is running there. Every line is a request of its own; the
    server numbers them in arrival order, which a replayed micro-batch of files reproduces: by the number of
    a `batch=N` folder if files have one and by name inside it, else by file time and name, then by split and line. File
    times are not kept by every store. A socket source cannot replay, so it is not restart-safe.
    """
    if folder is not None:
        reader = spark.readStream
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        lines = reader.text(folder)
        number = F.regexp_extract(F.col("_metadata.file_path"), "/batch=([0-9]+)/", 1).try_cast("bigint")
        arrival = F.struct(number.alias("n"), F.when(number.isNull(), F.col("_metadata.file_modification_time")).alias("t"),
                           F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_block_start").alias("b"))
    else:
        lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
        arrival = F.struct(F.lit(None).cast("bigint").alias("n"), F.current_timestamp().alias("t"), F.lit("").alias("f"), F.lit(0).cast("bigint").alias("b"))
    return lines.select(F.lit(None).cast("bigint").alias("request_id"), F.current_timestamp().alias("received_at"),
                        F.lit(None).cast("timestamp").alias("sent_at"), F.col("value").alias("line"),
                        arrival.alias("_arrival"))


@dataclass
class Progress:
    """The state between micro-batches; `parts` names who wrote into the epoch still open, or into later ones."""

    last_unit: int = PRIOR_UNIT
    next_ordinal: int = 0
    max_request_id: int | None = None
    parts: list[tuple[int, int, str]] = field(default_factory=list)  # (last epoch, unit, attempt)


class RequestServer:
    """The `foreachBatch` handler of the request stream, with its state under `root`."""

    def __init__(self, root: str, settings: ServeSettings = ServeSettings(), base: ModelVersion | None = None,
                 model_path: str | None = None):
        """`model_path` is where later starts find the model; each refresh saves its own there."""
        self.root = root
        self.model_path = model_path
        self.settings = settings
        self.base = base
        self.log_path = os.path.join(root, "log")
        self.recs_path = os.path.join(root, "recommendations")
        self.commits = CommitLog(os.path.join(root, "commits"))
        self.cells = CellStore(root, self.commits, partition_by=["version"])
        self.versions = SnapshotStore(os.path.join(root, "versions"))
        self._attempt = new_attempt()  # of all micro-batches of this run
        self._begun = PRIOR_UNIT  # the last micro-batch that this run began to write
        self._loaded: dict[int, ModelVersion] = {}
        self._base_commit: int | None = None
        self._progress: Progress | None = None
        self._published: set[int] | None = None

    # -- setup ---------------------------------------------------------------------------

    def initialize(self, prior_cells: DataFrame | None = None) -> None:
        """Load earlier cell writes before the stream's own, once per state folder.

        `prior_cells` holds cell writes with `CELL_COLS`, `seq` and `commit`; they are
        committed as unit -1, before micro-batch 0, and the stream's cell commits are
        numbered after the last of them.
        """
        spark = SparkSession.active()
        if PRIOR_UNIT in self.commits.units(spark):
            return
        base, attempt = 0, new_attempt()
        if prior_cells is not None:
            self.cells.write(prior_cells.withColumn("version", F.lit(0)), unit=PRIOR_UNIT, attempt=attempt)
            last = self.cells.writes(spark, pending=(PRIOR_UNIT, attempt)).agg(F.max("commit")).first()[0]
            base = 0 if last is None else int(last) + 1
        self.commits.commit(spark, PRIOR_UNIT, attempt, first_ordinal=0, n=0, cell_commit_base=base)

    def _cell_base(self, spark: SparkSession) -> int:
        """The first cell commit number of the stream, fixed when the state folder was initialized."""
        if self._base_commit is None:
            records = self.commits.records(spark)
            row = None if records is None else records.where(f"unit = {PRIOR_UNIT}").first()
            self._base_commit = 0 if row is None or row.cell_commit_base is None else int(row.cell_commit_base)
        return self._base_commit

    def progress(self, spark: SparkSession) -> Progress:
        """Where the stream stands, from the commit records at the first call."""
        if self._progress is None:
            self._progress = Progress()
            records = self.commits.records(spark)
            done = None if records is None else records.where(F.col("unit") > PRIOR_UNIT)
            if done is not None and not done.isEmpty():
                newest = done.agg(F.max("unit").alias("unit"), F.max(F.col("first_ordinal") + F.col("n")).alias("next"),
                                  F.max("max_request_id").alias("max_id")).first()
                first_open = newest.next // self.settings.requests_per_epoch
                parts = done.where(F.col("last_epoch") >= first_open).select("last_epoch", "unit", "attempt").collect()
                self._progress = Progress(newest.unit, newest.next, newest.max_id,
                                          sorted((r.last_epoch, r.unit, r.attempt) for r in parts))
        return self._progress

    def _epoch_log(self, spark: SparkSession, epoch: int, parts: list[tuple[int, int, str]]) -> DataFrame | None:
        """What the given micro-batches logged in an epoch, read from the partitions that may have it only."""
        writers = [f"{unit}/{attempt}" for last_epoch, unit, attempt in parts if last_epoch >= epoch]
        if not writers:
            return None
        version = epoch if self.settings.refresh else 0
        part = f"epoch={epoch}" if self.settings.log_by_batch else f"version={version}"
        log = spark.read.option("basePath", self.log_path).parquet(os.path.join(self.log_path, part))
        return log.where(F.concat_ws("/", "unit", "attempt").isin(writers) & (F.col("epoch") == epoch)).withColumn(
            "epoch", F.col("epoch").cast("bigint"))

    def _versions_published(self, spark: SparkSession) -> set[int]:
        if self._published is None:
            self._published = set(self.versions.committed(spark))
        return self._published

    def _publish(self, epoch: int, merged: DataFrame, model: FactorModel, merged_plays: int) -> None:
        plays = merged.select("user_name", "user_id", "artist_name", "artist_id", "plays")
        tables = {"plays": plays, "dictionary": rating_ops.artist_dictionary(plays)}
        self.versions.publish(tables, version=epoch + 1, models={"model": model}, epoch=epoch, merged_plays=merged_plays,
                              total_plays=plays.agg(F.sum("plays")).first()[0], n_users=model.user_factors.count(),
                              n_artists=model.item_factors.count())
        if self.model_path:
            model.save(self.model_path)

    def _version(self, spark: SparkSession, version: int) -> ModelVersion | None:
        """Version 0 is the stored input; later versions come from the snapshot store."""
        if version == 0:
            return self.base
        if version not in self._loaded:
            model = FactorModel.load(spark, self.versions.model_path(version, spark=spark))
            self._loaded[version] = ModelVersion(self.versions.read(version, "plays", spark), model,
                                                 self.versions.read(version, "dictionary", spark))
        return self._loaded[version]

    # -- per micro-batch -----------------------------------------------------------------

    def __call__(self, batch: DataFrame, stream_batch: int) -> None:
        self.process(batch, stream_batch)

    def process(self, batch: DataFrame, stream_batch: int) -> None:
        spark = batch.sparkSession
        s = self.settings
        state = self.progress(spark)
        if stream_batch <= state.last_unit:
            return
        attempt, offset = self._attempt, state.next_ordinal
        first_epoch = offset // s.requests_per_epoch
        prior_log = self._epoch_log(spark, first_epoch, state.parts) if offset % s.requests_per_epoch else None

        lines = None
        if "_arrival" in batch.columns:
            # Lines without ids are numbered after every committed request, in arrival order: batch number, file
            # time, file, split, then position inside the split. Kept meanwhile: many small files are slow to read again.
            batch = lines = batch.withColumn("_line", F.monotonically_increasing_id()).persist()
            numbered = self._numbered(batch, batch.limit(SMALL_BATCH + 1).count(), ["_arrival", "_line"])
            batch = numbered.withColumn("request_id", F.lit(offset) + F.col("pos") - 1).drop("pos", "_arrival", "_line")
        requests = parse_requests(distinct_requests(batch.select("request_id", "received_at", "line"))).persist()
        n_new, lowest, newest = requests.agg(F.count("*"), F.min("request_id"), F.max("request_id")).first()
        if lines is not None:
            lines.unpersist()
        fresh = requests
        if n_new and state.max_request_id is not None and lowest <= state.max_request_id:
            # Copies of earlier requests are possible only in a batch that goes back in request ids.
            logged = self.log(spark).where(F.col("request_id") >= F.lit(lowest)).select("request_id")
            fresh = written(requests.join(logged, "request_id", "left_anti"), "new_requests")
            n_new = fresh.count()
        if n_new == 0:
            requests.unpersist()
            return
        ordinal = F.lit(offset) + F.col("pos") - 1
        placed = (self._numbered(fresh, n_new, ["request_id"]).withColumn("ordinal", ordinal)
                  .withColumn("batch_id", F.expr(f"ordinal div {int(s.batch_size)}"))
                  .withColumn("epoch", F.expr(f"batch_id div {int(s.batches_per_epoch)}"))
                  .withColumn("user_id", java_hash("user_name"))
                  .withColumn("artist_id", java_hash("artist_name"))
                  .drop("pos"))
        total = offset + n_new
        last_epoch = (total - 1) // s.requests_per_epoch
        unit = (stream_batch, attempt)
        again, self._begun = self._begun == stream_batch, stream_batch
        parts = [*state.parts, (last_epoch, *unit)]

        outcomes: Counter[str] = Counter()
        if s.refresh:
            for epoch in range(first_epoch, last_epoch + 1):
                outcomes += self._serve(placed.where(F.col("epoch") == epoch), prior_log, unit, epoch, n_new, again)
                if total >= (epoch + 1) * s.requests_per_epoch:
                    self._refresh(spark, epoch, parts)
        else:
            outcomes += self._serve(placed, prior_log, unit, 0, n_new, again)
        requests.unpersist()
        max_id = newest if state.max_request_id is None else max(newest, state.max_request_id)
        self.commits.commit(spark, stream_batch, attempt, first_ordinal=offset, n=n_new, last_epoch=last_epoch,
                            max_request_id=max_id, **{f"n_{status}": outcomes[status] for status in STATUSES})
        open_epoch = total // s.requests_per_epoch
        self._progress = Progress(stream_batch, total, max_id, [part for part in parts if part[0] >= open_epoch])

    @staticmethod
    def _numbered(rows: DataFrame, n: int, order: list[str | Column]) -> DataFrame:
        return with_position_of_few(rows, order) if n <= SMALL_BATCH else with_position(rows, order)

    def _statuses(self, requests: DataFrame, prior_log: DataFrame | None, known: DataFrame | None) -> DataFrame:
        valid = F.col("valid")
        if not self.settings.statuses:
            return requests.withColumn("status", F.when(valid, LOGGED).otherwise(REJECTED))
        firsts = (requests.where(valid).groupBy("epoch", "user_name")
                  .agg(F.min("ordinal").alias("_first_ordinal")))
        if prior_log is not None:
            seen = (prior_log.where(F.col("status").isin(SERVED, UNKNOWN))
                    .select("epoch", "user_name").distinct())
            firsts = firsts.join(seen, ["epoch", "user_name"], "left_anti")
        marked = requests.join(firsts, ["epoch", "user_name"], "left")
        if known is not None:
            marked = marked.join(known.withColumn("_known", F.lit(True)), "user_id", "left")
        else:
            marked = marked.withColumn("_known", F.lit(False))
        status = (F.when(~valid, REJECTED)
                  .when(F.col("ordinal") != F.coalesce(F.col("_first_ordinal"), F.lit(-1)), REPEAT)
                  .when(F.col("_known").isNotNull() & F.col("_known"), SERVED)
                  .otherwise(UNKNOWN))
        return marked.withColumn("status", status).drop("_first_ordinal", "_known")

    def _serve(self, requests: DataFrame, prior_log: DataFrame | None, unit: tuple[int, str], version: int,
               n: int, again: bool) -> Counter[str]:
        """Log the requests with their outcomes, and give served listeners their lists; returns the outcome counts.

        `n` is the size of the micro-batch; `again` says that an earlier try of it may have left files to replace.
        """
        stream_batch, attempt = unit
        s = self.settings
        current = self._version(requests.sparkSession, version)
        statuses = self._statuses(requests, prior_log, None if current is None else current.known).persist()
        counted = Observation()
        line = F.when(F.col("valid"), rating_line(F.lit("1")))
        rows = statuses.select("request_id", "received_at", "ordinal", "status", "user_name", "user_id",
                               "artist_name", "artist_id", line.alias("line"), "epoch", "batch_id")
        if n <= SMALL_BATCH:
            rows = rows.coalesce(1)
        elif s.log_by_batch:  # small files are slow to write, so every core takes its share of them
            rows = rows.repartition(_tasks(requests.sparkSession), "batch_id")
        partitions = ["epoch", "batch_id"] if s.log_by_batch else ["version"]
        log = (rows if s.log_by_batch else rows.withColumn("version", F.lit(version))).observe(
            counted, *[F.count_if(F.col("status") == status).alias(status) for status in STATUSES])
        writes = [lambda: write_attempt(log, self.log_path, stream_batch, attempt, partitions, again)]
        recommend = s.statuses and s.recommend and current is not None
        if recommend:
            writes.append(lambda: self._recommend(statuses.where(F.col("status") == SERVED), version, unit, again))
        at_once(requests.sparkSession, writes)
        statuses.unpersist()
        return Counter(counted.get)

    def _recommend(self, served: DataFrame, version: int, unit: tuple[int, str], again: bool) -> None:
        """Store the lists of the served requests, and their artists as score cells, in one partition per model version."""
        stream_batch, attempt = unit
        k, current = self.settings.k, self._version(served.sparkSession, version)
        users = served.select("user_name", "user_id").distinct()
        lists = recommend_unheard(users, current.model.user_factors, current.catalog, current.history, current.names, k)
        recs = served.select("request_id", "ordinal", "epoch", "batch_id", "user_name").join(
            lists.drop("user_id"), "user_name").withColumn("version", F.lit(version)).persist()
        commit = self._cell_base(served.sparkSession) + stream_batch
        cells = recs.select("user_name", "artist_name", "score", "epoch", "batch_id",
                            (F.col("ordinal") * (k + 1) + F.col("rank")).alias("seq"), F.lit(commit).alias("commit"), "version")
        listed = recs.select("request_id", "epoch", "batch_id", "user_name", "rank", "artist_id", "artist_name", "score", "version")
        at_once(served.sparkSession, [lambda: write_attempt(listed, self.recs_path, stream_batch, attempt, ["version"], again),
                                       lambda: self.cells.write(cells, unit=stream_batch, attempt=attempt, again=again)])
        recs.unpersist()

    def _refresh(self, spark: SparkSession, epoch: int, parts: list[tuple[int, int, str]]) -> None:
        """Merge epoch `epoch`'s valid requests, rerate, retrain and publish version epoch + 1, once."""
        if epoch + 1 in self._versions_published(spark):
            return
        log = self._epoch_log(spark, epoch, parts).where(F.col("status") != REJECTED)
        logged = log.select("user_name", "artist_name", F.lit(1).cast("bigint").alias("plays"))
        plays = self._version(spark, epoch).plays.select("user_name", "artist_name", "plays")
        merged = written(merge_plays(plays, logged), "merged_plays")
        model = train_factor_model(rating_ops.rating_triples(rating_ops.scale_ratings(merged)), num_blocks=self.settings.num_blocks)
        self._publish(epoch, merged, model, logged.count())
        self._versions_published(spark).add(epoch + 1)

    # -- results -------------------------------------------------------------------------

    def log(self, spark: SparkSession) -> DataFrame:
        """Every committed request once; no rows before the first one."""
        log = read_committed(spark, self.log_path, self.commits)
        if log is None:
            return spark.createDataFrame([], LOG_SCHEMA)
        return _typed(log, LOG_SCHEMA)

    def recommendations(self, spark: SparkSession) -> DataFrame:
        recs = read_committed(spark, self.recs_path, self.commits)
        if recs is None:
            return spark.createDataFrame([], RECOMMENDATION_SCHEMA)
        return _typed(recs, RECOMMENDATION_SCHEMA)

    def latest_plays(self, spark: SparkSession) -> DataFrame:
        """The plays of the newest version, one row per listener and artist."""
        latest = self.versions.latest(spark)
        if latest is None:
            return sum_plays(self.base.plays)
        return self.versions.read(latest, "plays", spark)

    def published(self, spark: SparkSession) -> DataFrame:
        """One row per published version, with what was merged and trained."""
        records = self.versions.commits.records(spark)
        if records is None:
            return spark.createDataFrame([], VERSION_SCHEMA)
        return records.select(F.col("unit").alias("version"), *[F.col(name).cast("bigint").alias(name) for name in (
            "epoch", "merged_plays", "total_plays", "n_users", "n_artists")], "committed_at")


def _tasks(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _typed(rows: DataFrame, schema: str) -> DataFrame:
    """Committed rows in the columns and types of `schema`; the values of partition folders come without them."""
    fields = (pair.split(" ") for pair in schema.split(", "))
    return rows.withColumnRenamed("unit", "stream_batch").select(*[F.col(name).cast(kind).alias(name) for name, kind in fields])


def run_until_caught_up(stream: DataFrame, server: RequestServer, checkpoint: str):
    """Process everything available in the stream once, then stop (restartable from `checkpoint`)."""
    query = (stream.writeStream.foreachBatch(server).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def start(stream: DataFrame, server: RequestServer, checkpoint: str, interval: str = "1 second"):
    """Run the server continuously with one micro-batch per interval; returns the `StreamingQuery`."""
    return (stream.writeStream.foreachBatch(server).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


def ingest_request_stream(stream: DataFrame, out_path: str, checkpoint: str):
    """Parse a request stream into `request_id, received_at, user_name, artist_name, valid`, one row per id.

    Copies of any age are removed by bitmaps of the request ids seen, which live in
    the checkpoint, and the Parquet file sink commits each micro-batch exactly once, so
    restarting from the same checkpoint neither loses nor repeats a request. Processes
    what is available, then stops; returns the finished query.
    """
    events = first_deliveries(stream.select("request_id", F.unix_micros("received_at").alias("received_at"), "line"))
    parsed = parse_requests(events).select("request_id", F.timestamp_micros("received_at").alias("received_at"),
                                           "user_name", "artist_name", "valid")
    query = (parsed.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
