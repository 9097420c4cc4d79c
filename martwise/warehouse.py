"""Warehouse storage on plain Parquet: dimensions, fact, pending, rejects and a load log.

Layout under one warehouse folder:

    customer/ product/ store/ supplier/   dimensions with valid_from, valid_to,
                                          is_current, partitioned by load_id
    fact/        the 22 fact columns + src_file, src_row, partitioned by load_id, then year
    pending/     orders that began to wait for dimension data in each load
    released/    orders that a later load turned into facts, or found to wait for something else
    rejects/     feed lines that cannot become facts, with a reason, per load_id
    winners/     (order_id, file_name, row_idx) chosen as winner by each load
    winner_index/  winners of earlier loads by blocks of order ids
    superseded/  earlier winners replaced by a line that precedes them
    fact_compacted/  facts of all loads up to one, in few files; compactions/ lists the finished ones
    load_ids/    a marker for each load id that a job has taken
    passes/      the same tables for loads that ran together, a folder for each pass
    load_log/    one row per finished load, written last, with the dimension state that it used

Every load has an id of its own, greater than those of all loads that finished
before it, and overwrites only its own folders (``load_id=<id>``). Its inputs are
fixed: its lines, the facts and winners of earlier loads, and the dimension
rows noted in the load log. Running a finished load again rewrites the same
partitions with the same rows, whatever was loaded since. Readers see only
loads recorded in the load log, so a half-written load is invisible.

Loads run one after another, whoever starts them. A load that finds at its end
that another one has finished meanwhile is refused and can simply be run again.
Plain Parquet offers neither transactions nor MERGE; a reader that looks at a
load while it is being replayed may see part of it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from martwise import markers, order_index, schemas
from martwise.functions.calendar import calendar_columns
from martwise.operators.dedup import LINE_ORDER, first_per_key
from martwise.operators.joins import BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS
from martwise.plans.dimensions import Dimensions, stamp_validity
from martwise.plans.fact import feed_reject_reason, match_dimensions, WINNER_VALUES
from martwise.sources.tables import feed_lines

DIMENSION_TABLES = ("customer", "product", "store", "supplier")
STAGE_COUNTS = ("rejected", "new_winners", "superseded", "facts", "pending")
LOAD_LOG_SCHEMA = StructType([
    StructField("load_id", LongType(), False),
    StructField("kind", StringType(), True),
    StructField("finished_at", TimestampType(), True),
] + [StructField(name, LongType(), True) for name in STAGE_COUNTS] + [
    StructField("source", StringType(), True),
    StructField("saw", LongType(), True),      # newest load whose dimension rows it used
    StructField("tried", LongType(), True),   # the same of the load before it: what waiting orders had been tried with
    StructField("pass_id", StringType(), True),    # the pass over many batches that wrote it, if any
    StructField("landed_first", TimestampType(), True), StructField("landed_last", TimestampType(), True)])
WINNER_SCHEMA = StructType([
    StructField("order_id", LongType(), False),
    StructField("file_name", StringType(), False),
    StructField("row_idx", LongType(), False),
    StructField("load_id", LongType(), False),
])


FEW_LOADS = 32   # loads whose files are named one by one when they are read


def _path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists. A read with an explicit schema infers
    nothing, so it fails only when the path is missing."""
    try:
        spark.read.schema("_probe int").parquet(path)
        return True
    except AnalysisException:
        return False


def _no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that Spark knows to be empty when it plans, so that it leaves
    out joins with it and whatever would be read or shuffled only for them."""
    nothing = spark.sql("VALUES (1)").where("false")
    return nothing.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, warehouse: str, table: str, schema: StructType) -> DataFrame:
    try:   # one listing of the folder: a read with a schema fails only when the path is missing
        return spark.read.schema(schema).parquet(_path(warehouse, table))
    except AnalysisException:
        return _no_rows(spark, schema)


def create_warehouse(spark: SparkSession, warehouse: str) -> None:
    """Create the warehouse folder and an empty load log if absent. Existing
    data is never erased."""
    log = _path(warehouse, "load_log")
    if not _exists(spark, log):
        spark.createDataFrame([], LOAD_LOG_SCHEMA).write.mode("append").parquet(f"{log}/commit=0")


def open_warehouse(spark: SparkSession, location: str) -> str:
    """Folder of the warehouse that stands at ``location``, created if there is
    none. It is the one that the last reset began."""
    numbers = [int(n) for n in markers.names(spark, _path(location, "generations"))]
    return _generation(spark, location, max(numbers, default=1))


def reset_warehouse(spark: SparkSession, location: str) -> str:
    """Begin the warehouse at ``location`` anew and return its empty folder.

    Whoever opens the location from now on finds nothing of the old warehouse: no
    table, load record or reserved id, and no position of a stream whose
    checkpoint lies in the warehouse's folder. Old files are left to the
    storage's own clean-up; this library deletes none."""
    numbers = [int(n) for n in markers.names(spark, _path(location, "generations"))]
    return _generation(spark, location, max(numbers, default=0) + 1)


def _generation(spark: SparkSession, location: str, number: int) -> str:
    markers.create(spark, f"{_path(location, 'generations')}/{number}")
    folder = _path(location, f"generation-{number}")
    create_warehouse(spark, folder)
    return folder


def _write(df: DataFrame, warehouse: str, table: str, partition_by: list[str], load_id: int) -> None:
    """Replace one load's partition of a table with ``df``.

    ``partition_by`` ends with ``load_id``; the load's folder
    ``<table>/load_id=<id>`` alone is overwritten, so other loads' folders are
    never touched or listed by the write. Remaining partition columns (such as
    year) become sub-folders of it."""
    assert partition_by[-1] == "load_id"
    # The whole folder of the load is replaced, whatever the session's overwrite mode.
    writer = df.drop("load_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
    if len(partition_by) > 1:
        writer = writer.partitionBy(*partition_by[:-1])
    writer.parquet(f"{_path(warehouse, table)}/load_id={load_id}")


def _write_all(writes: list[tuple], concurrent: bool = False) -> None:
    """Run writes of one load. With ``concurrent`` they are submitted as
    parallel Spark jobs from driver threads (small writes of a micro-batch are
    dominated by per-job latency); all must finish before this returns, and the
    first failure is raised."""
    if not concurrent or len(writes) < 2:
        for w in writes:
            _write(*w)
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(_write, *w) for w in writes]:
            future.result()


class LoadHistory:
    """The finished loads of a warehouse, as a job knows them that runs many loads.
    A look reads only what the load log has gained since the last one."""

    FIELDS = ("load_id", "finished_at", "kind", "source", "saw", "tried", "new_winners", "pass_id")

    def __init__(self, warehouse: str):
        self.folder = _path(warehouse, "load_log")
        self.parts, self.loads = {"0"}, []

    def look(self, spark: SparkSession) -> LoadHistory:
        if markers.count(spark, self.folder) != len(self.parts):
            found = [name.removeprefix("commit=") for name in markers.names(spark, self.folder)]
            new = [f"{self.folder}/commit={part}" for part in found if part not in self.parts]
            rows = spark.read.schema(LOAD_LOG_SCHEMA).option("basePath", self.folder).parquet(*new) if new else None
            part = F.element_at(F.split(F.col("_metadata.file_path"), "/commit="), -1)
            # A part without rows is still being written: it is read again next time.
            for row in rows.select(*self.FIELDS, F.substring_index(part, "/", 1)).collect() if new else []:
                self.note(row[-1], *row[:-1])
        return self

    def note(self, part: str, *values) -> None:
        self.parts.add(part)
        self.loads.append(Row(*self.FIELDS)(*values))

    @property
    def finished(self) -> int:
        return len({r.load_id for r in self.loads})


@dataclass
class Load:
    """A load that is about to run: its id, and what fixes its inputs."""

    load_id: int
    kind: str
    source: str | None
    finished: bool          # it has run before, so this is a replay
    saw: int | None
    tried: int | None
    log_rows: int           # finished loads when it began
    landed: tuple = (None, None)   # when the first and the last of its lines' files landed, if known
    history: LoadHistory | None = None


def _take_ids(spark: SparkSession, warehouse: str, first: int, count: int, owner: str) -> int:
    """Take ``count`` successive load ids from ``first`` on that no job has taken; returns the first."""
    while not markers.create(spark, f"{_path(warehouse, 'load_ids')}/{first}", f"{count} {owner}"):
        taken = markers.read(spark, f"{_path(warehouse, 'load_ids')}/{first}")
        first += int(taken.split(" ")[0] or 1)
    return first


def begin_load(spark: SparkSession, warehouse: str, kind: str, source: str | None = None,
               load_id: int | None = None, saw: int | None = None, history: LoadHistory | None = None) -> Load:
    """The load that ``kind`` and ``source`` name, if it has finished; otherwise a new one.

    Without ``load_id`` a new load takes the next free id. An id can be named for a
    new load as well; one that another job holds is refused. An unfinished load
    that runs again under a new id leaves files behind that nobody reads."""
    if history is None:
        create_warehouse(spark, warehouse)
        history = LoadHistory(warehouse)
    loads = history.look(spark).loads
    owner = f"{kind} {source or ''}"
    own = [r for r in loads if (r.load_id == load_id if load_id is not None else source and (r.kind, r.source) == (kind, source))]
    newest = max((r.load_id for r in loads), default=0)
    if own:
        last = max(own, key=lambda r: (r.load_id, r.finished_at))
        if f"{last.kind} {last.source or ''}" != owner:
            raise ValueError(f"load {load_id} belongs to another job: {last.kind} {last.source or ''}")
        return Load(last.load_id, kind, source, True, last.saw, last.tried, history.finished, history=history)
    if load_id is None:
        load_id = _take_ids(spark, warehouse, newest + 1, 1, owner)
    elif load_id <= newest:
        raise ValueError(f"load {load_id} would precede load {newest}, which has finished")
    elif not markers.create(spark, f"{_path(warehouse, 'load_ids')}/{load_id}", f"1 {owner}"):
        held = markers.read(spark, f"{_path(warehouse, 'load_ids')}/{load_id}").partition(" ")[2]
        if held != owner:
            raise ValueError(f"load {load_id} belongs to another job: {held}")
    feed = max((r for r in loads if r.kind != "master"), key=lambda r: r.load_id, default=None)
    return Load(load_id, kind, source, False, saw, feed and feed.saw, history.finished, history=history)


def _write_log(spark: SparkSession, warehouse: str, rows: DataFrame, name: str, log_rows: int | None,
               history: LoadHistory | None = None) -> None:
    """Record finished loads as the log's part ``name``. ``log_rows`` is how many
    there were when they began, unless they had finished before."""
    if log_rows is not None and (history or LoadHistory(warehouse)).look(spark).finished != log_rows:
        raise RuntimeError("another load has finished meanwhile; run this one again")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{_path(warehouse, 'load_log')}/commit={name}")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _log_load(spark: SparkSession, warehouse: str, load: Load, counts: dict[str, int] | None = None) -> None:
    """Record a finished load, with its stage counts when it loaded feed lines."""
    counts = counts or {}
    now = _now()
    values = (load.load_id, load.kind, now, *[counts.get(name) for name in STAGE_COUNTS],
              load.source, load.saw, load.tried, None, *load.landed)
    # Literals, since rows made of Python values would start Python workers for each load.
    # Over a row that the plan holds itself they are plain values: no code is compiled for them.
    row = spark.sql("VALUES (1)").select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, LOAD_LOG_SCHEMA)])
    _write_log(spark, warehouse, row, str(load.load_id), None if load.finished else load.log_rows, load.history)
    if load.history and not load.finished:
        load.history.note(str(load.load_id), load.load_id, now.replace(tzinfo=None), load.kind, load.source, load.saw, load.tried,
                          counts.get("new_winners"), None)


def load_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Finished loads with their kind, finish time and stage counts."""
    log = _read(spark, warehouse, "load_log", LOAD_LOG_SCHEMA)
    values = [c for c in LOAD_LOG_SCHEMA.fieldNames() if c != "load_id"]
    last = log.groupBy("load_id").agg(F.max_by(F.struct(*values), "finished_at").alias("last"))   # of replays
    return last.select("load_id", "last.*")


def logged_loads(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ids of the loads recorded as finished."""
    return _read(spark, warehouse, "load_log", LOAD_LOG_SCHEMA).select("load_id").distinct()


def _committed(df: DataFrame, spark: SparkSession, warehouse: str, before: int | None = None) -> DataFrame:
    logged = _read(spark, warehouse, "load_log", LOAD_LOG_SCHEMA).where("pass_id IS NULL").select("load_id")
    if before is not None:
        # On both sides: a load that runs again must not read the folders it replaces.
        logged, df = logged.where(F.col("load_id") < before), df.where(F.col("load_id") < before)
    return df.join(logged, "load_id", "left_semi")


def _rows(spark: SparkSession, warehouse: str, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """What finished loads wrote to a feed table, each alone or in a pass over
    many. A load of a pass that has run again alone is read from its own folder."""
    alone = _committed(_read(spark, warehouse, table, schema), spark, warehouse, before)
    try:
        rows = spark.read.schema(StructType([*schema.fields, StructField("pass_id", StringType())])).parquet(
            _path(warehouse, f"passes/{table}"))
    except AnalysisException:   # no pass has run
        return alone
    log = _read(spark, warehouse, "load_log", LOAD_LOG_SCHEMA).select("load_id", "pass_id")
    rows = (rows.join(log.where("pass_id IS NOT NULL"), ["load_id", "pass_id"], "left_semi")
            .join(log.where("pass_id IS NULL"), "load_id", "left_anti").drop("pass_id"))
    return alone.unionByName(rows if before is None else rows.where(F.col("load_id") < before))


# --- dimensions ---------------------------------------------------------------------

DIM_SCHEMAS = {"customer": schemas.DIM_CUSTOMER, "product": schemas.DIM_PRODUCT,
               "store": schemas.DIM_STORE, "supplier": schemas.DIM_SUPPLIER}


def _dim_storage_schema(name: str) -> StructType:
    fields = list(DIM_SCHEMAS[name].fields) + [StructField(n, t, True) for n, t, _ in schemas.VALIDITY]
    return StructType(fields + [StructField("load_id", LongType(), False)])


def read_dimension(spark: SparkSession, warehouse: str, name: str, load_id: int | None = None) -> DataFrame:
    """A dimension as loaded (logged loads only), with its validity columns;
    with ``load_id`` only the rows that this load appended."""
    df = _read(spark, warehouse, name, _dim_storage_schema(name))
    if load_id is not None:
        df = df.where(F.col("load_id") == load_id)
    return _committed(df, spark, warehouse).drop("load_id")


def read_dimensions(spark: SparkSession, warehouse: str, include_load: int | None = None,
                    as_of: int | None = None) -> Dimensions:
    """The four loaded dimensions, reduced to their warehouse columns.
    ``include_load`` also shows the rows of a load still in progress (the load
    that is about to use them); ``as_of`` hides those of later loads."""
    if as_of is None:
        as_of = include_load or logged_loads(spark, warehouse).agg(F.max("load_id")).first()[0] or 0
    cols = {n: [f.name for f in DIM_SCHEMAS[n].fields] for n in DIMENSION_TABLES}
    out = []
    for n in DIMENSION_TABLES:
        stored = _read(spark, warehouse, n, _dim_storage_schema(n))
        visible = _committed(stored, spark, warehouse, as_of + 1 if include_load is None else include_load)
        if include_load is not None:
            visible = visible.unionByName(stored.where(F.col("load_id") == include_load))
        out.append(visible.select(*cols[n]))
    return Dimensions(*out, as_of=as_of)


def append_new_keys(spark: SparkSession, warehouse: str, name: str, rows: DataFrame, load_id: int,
                    loaded_at: dt.datetime | None = None) -> int:
    """Write the rows of ``rows`` whose id the dimension does not hold yet
    (loads before ``load_id``), stamped with validity, as the load's partition.
    Returns how many rows were written."""
    existing = _committed(_read(spark, warehouse, name, _dim_storage_schema(name)), spark, warehouse, load_id)
    new = rows.join(existing.select("id"), "id", "left_anti")
    out = stamp_validity(new, loaded_at).withColumn("load_id", F.lit(load_id).cast("long"))
    written = Observation(f"{name}_rows")
    _write(out.observe(written, F.count(F.lit(1)).alias("rows")), warehouse, name, ["load_id"], load_id)
    return int(written.get.get("rows", 0))


def load_dimensions(spark: SparkSession, warehouse: str, rows: dict[str, DataFrame], source: str,
                    loaded_at: dt.datetime | None = None) -> int:
    """Append the rows of some dimensions (by name) whose keys are not loaded yet,
    stamped with validity, as the load of the delivery ``source``; returns its id.
    A delivery that has been loaded appends nothing when it comes again."""
    load = begin_load(spark, warehouse, "master", source)
    if not load.finished:
        for name, df in rows.items():
            append_new_keys(spark, warehouse, name, df, load.load_id, loaded_at)
        _log_load(spark, warehouse, load)
    return load.load_id


def store_rejects(spark: SparkSession, warehouse: str, table: str, rows: DataFrame, kind: str, source: str) -> DataFrame:
    """Append rejected lines to the rejects table ``table`` and return the table.

    A line (file name and line index) that the table holds already is not stored
    again. ``kind`` and ``source`` name the load, as for ``begin_load``."""
    schema = StructType([*rows.schema.fields, StructField("load_id", LongType(), False)])
    load = begin_load(spark, warehouse, kind, source)
    if not load.finished:
        known = _committed(_read(spark, warehouse, table, schema), spark, warehouse, load.load_id).select(*LINE_ORDER)
        _write(rows.join(known, list(LINE_ORDER), "left_anti"), warehouse, table, ["load_id"], load.load_id)
        _log_load(spark, warehouse, load)
    return _committed(_read(spark, warehouse, table, schema), spark, warehouse).select(*rows.columns)


def load_master_data(spark: SparkSession, warehouse: str, customers: DataFrame, products: DataFrame,
                     load_id: int | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the four dimensions from raw master rows, appending only keys not
    loaded yet, store the lines that a dimension refuses, then log the load.
    A second run writes nothing, under a new load id as under a finished one,
    whose rows keep their validity stamps.
    Returns one row per dimension: rows written and rejected source lines."""
    from martwise.plans.dimensions import master_rejects

    load = begin_load(spark, warehouse, "master", load_id=load_id)
    load_id = load.load_id
    refused = master_rejects(customers, products)
    written = dict.fromkeys(DIMENSION_TABLES, 0)
    if not load.finished:
        built = Dimensions.from_masters(customers, products)
        written = {name: append_new_keys(spark, warehouse, name, df, load_id, loaded_at)
                   for name, df in built.items()}
        known = _committed(_read(spark, warehouse, "master_rejects", MASTER_REJECT_STORAGE), spark, warehouse, load_id)
        line = ["dimension", *LINE_ORDER]
        _write(refused.join(known.select(*line), line, "left_anti"), warehouse, "master_rejects", ["load_id"], load_id)
        _log_load(spark, warehouse, load)
    rejected = {r["dimension"]: r["count"] for r in refused.groupBy("dimension").count().collect()}
    rows = [(n, written[n], rejected.get(n, 0)) for n in DIMENSION_TABLES]
    return spark.createDataFrame(rows, "dimension string, rows_written bigint, rejected_lines bigint")


MASTER_REJECT_STORAGE = StructType([
    StructField("dimension", StringType(), False), StructField("file_name", StringType(), False),
    StructField("row_idx", LongType(), False), StructField("source_key", StringType(), True),
    StructField("reason", StringType(), True), StructField("load_id", LongType(), False)])


def read_master_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Master lines that a dimension refused, with their key and reason."""
    return _committed(_read(spark, warehouse, "master_rejects", MASTER_REJECT_STORAGE), spark, warehouse).drop("load_id")


# --- facts ------------------------------------------------------------------------------

FACT_STORAGE = StructType(list(schemas.FACT.fields) + [
    StructField("src_file", StringType(), True), StructField("src_row", LongType(), True),
    StructField("load_id", LongType(), False)])
PENDING_STORAGE = StructType([
    StructField("id", LongType(), False), StructField("file_name", StringType(), False),
    StructField("row_idx", LongType(), False), StructField("customer_id", LongType(), True),
    StructField("product_key", LongType(), True), StructField("quantity", schemas.FACT["quantity"].dataType, True),
    StructField("order_date", schemas.FACT["date"].dataType, True), StructField("landed_at", TimestampType(), True),
    StructField("missing", StringType(), True), StructField("load_id", LongType(), False)])
REJECT_STORAGE = StructType([
    StructField("file_name", StringType(), False), StructField("row_idx", LongType(), False),
    StructField("order_id", LongType(), True), StructField("product_id", StringType(), True),
    StructField("quantity", StringType(), True), StructField("order_date", StringType(), True),
    StructField("reason", StringType(), True), StructField("load_id", LongType(), False)])


def read_fact(spark: SparkSession, warehouse: str, load_id: int | None = None, as_of: int | None = None) -> DataFrame:
    """The fact table as readers see it: rows of logged loads whose winning line
    has not been superseded, 22 columns. Filters on year prune partitions.
    ``load_id`` restricts it to the rows one load appended; ``as_of`` shows it as
    it stood once that load had finished."""
    before = None if as_of is None else as_of + 1
    fact = _rows(spark, warehouse, "fact", FACT_STORAGE, before)
    gone = _rows(spark, warehouse, "superseded", WINNER_SCHEMA, before)
    up_to = compacted_up_to(spark, warehouse)
    if up_to is not None and (as_of is None or up_to <= as_of):   # compacted rows have already lost what loads up to there superseded
        fact = _read_compacted(spark, warehouse, up_to).unionByName(fact.where(F.col("load_id") > up_to))
        gone = gone.where(F.col("load_id") > up_to)
    if load_id is not None:
        fact = fact.where(F.col("load_id") == load_id)
    return _still_winning(spark, warehouse, fact, gone).select(*schemas.FACT_COLUMNS)


def _still_winning(spark: SparkSession, warehouse: str, fact: DataFrame, gone: DataFrame) -> DataFrame:
    """Stored facts without the superseded lines ``gone``. These are few as a rule;
    the load log bounds their number, and up to the limit for dimensions they are
    sent to the facts, which are then not shuffled."""
    gone = gone.select(F.col("order_id").alias("id"), F.col("file_name").alias("src_file"),
                       F.col("row_idx").alias("src_row"))
    rows = _read(spark, warehouse, "load_log", LOAD_LOG_SCHEMA).agg(F.sum("superseded")).first()[0] or 0
    if rows <= int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))):
        gone = F.broadcast(gone)
    return fact.join(gone, ["id", "src_file", "src_row"], "left_anti")


COMPACTION_SCHEMA = StructType([StructField("finished_at", TimestampType(), True),
                                StructField("load_id", LongType(), False)])


def compacted_up_to(spark: SparkSession, warehouse: str) -> int | None:
    """The newest load whose facts are read from compacted files, if any."""
    return _read(spark, warehouse, "compactions", COMPACTION_SCHEMA).agg(F.max("load_id")).first()[0]


def _read_compacted(spark: SparkSession, warehouse: str, up_to: int) -> DataFrame:
    schema = StructType([*FACT_STORAGE.fields[:-1], StructField("from_load", LongType(), False)])
    rows = _read(spark, warehouse, f"fact_compacted/load_id={up_to}", schema)
    return rows.withColumnRenamed("from_load", "load_id")


def compact_facts(spark: SparkSession, warehouse: str, up_to: int) -> bool:
    """Gather the facts of all loads up to ``up_to`` into a few files per year,
    without the lines that those loads superseded. Returns whether there was
    anything to do.

    All loads up to there must be finished, and later ones take greater ids.
    Readers switch to the new files once they are complete. The files of the
    single loads stay, unread by reports, so that any load can be run again."""
    before = compacted_up_to(spark, warehouse)
    if before is not None and before >= up_to:
        return False
    fact = _rows(spark, warehouse, "fact", FACT_STORAGE, up_to + 1)
    gone = _rows(spark, warehouse, "superseded", WINNER_SCHEMA, up_to + 1)
    if before is not None:
        fact = _read_compacted(spark, warehouse, before).unionByName(fact.where(F.col("load_id") > before))
        gone = gone.where(F.col("load_id") > before)
    kept = _still_winning(spark, warehouse, fact, gone).withColumnRenamed("load_id", "from_load")
    _write(kept.hint("rebalance", "year"), warehouse, "fact_compacted", ["year", "load_id"], up_to)
    done = spark.createDataFrame([(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), up_to)], COMPACTION_SCHEMA)
    _write(done, warehouse, "compactions", ["load_id"], up_to)
    return True


def read_winners(spark: SparkSession, warehouse: str) -> DataFrame:
    """Winning lines chosen by every logged load (order_id, file_name, row_idx, load_id)."""
    return _rows(spark, warehouse, "winners", WINNER_SCHEMA)


def _winners_since(spark: SparkSession, warehouse: str, history: LoadHistory, after: int, before: int) -> DataFrame | None:
    """Winners of the loads between two others; None if they have none."""
    loads = [r for r in history.loads if after < r.load_id < before and r.new_winners]
    if not loads:
        return None
    if len(loads) > FEW_LOADS or any(r.pass_id for r in loads):
        return _rows(spark, warehouse, "winners", WINNER_SCHEMA, before).where(F.col("load_id") > after).drop("load_id")
    # A few loads are read by name: the folders of all others needn't be listed.
    folders = [f"{_path(warehouse, 'winners')}/load_id={i}" for i in sorted({r.load_id for r in loads})]
    return spark.read.schema(StructType(WINNER_SCHEMA.fields[:-1])).parquet(*folders)


def index_winners(spark: SparkSession, warehouse: str, history: LoadHistory | None = None) -> bool:
    """Index the winners of the loads finished since the last call, so that later
    loads find their orders among them without reading them all. Returns whether
    there were any. To be called now and then; a load reads winners that are not
    indexed yet as a whole. The outcome of loads doesn't depend on it."""
    folder = _path(warehouse, "winner_index")
    chain = order_index.parts(spark, folder)
    done = chain[0].up_to if chain else 0
    history = (history or LoadHistory(warehouse)).look(spark)
    since = {r.load_id: r.new_winners or 0 for r in history.loads if r.load_id > done}
    if not any(since.values()):
        return False
    rows = _winners_since(spark, warehouse, history, done, max(since) + 1)
    order_index.add(spark, folder, rows, max(since), sum(since.values()))
    return True


def _earlier_winners(spark: SparkSession, warehouse: str, history: LoadHistory, orders: DataFrame, before: int,
                     blocks: list | None = None) -> DataFrame:
    """Winners of the loads before ``before``, at least all those of ``orders`` (order_id),
    which fall in ``blocks`` of the index, if known."""
    folder = _path(warehouse, "winner_index")
    chain = order_index.parts(spark, folder, before)
    recent = _winners_since(spark, warehouse, history, chain[0].up_to if chain else 0, before)
    found = order_index.near(spark, folder, chain, orders, blocks) if chain else None
    if recent is None:
        return found if found is not None else _no_rows(spark, StructType(WINNER_SCHEMA.fields[:-1]))
    return recent if found is None else recent.unionByName(found)


def read_pending(spark: SparkSession, warehouse: str) -> DataFrame:
    """Winners waiting for dimension data, as of the last logged load."""
    return _waiting(spark, warehouse).drop("load_id")


def read_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rejected feed lines of logged loads, one row per line (a line landed
    again in a later load is reported once, from its first load)."""
    rejects = _rows(spark, warehouse, "rejects", REJECT_STORAGE)
    cols = [c for c in REJECT_STORAGE.fieldNames() if c not in LINE_ORDER and c != "load_id"]
    return first_per_key(rejects, list(LINE_ORDER), ["load_id"], cols).drop("load_id")


def reject_rows(lines: DataFrame, load_id: int) -> DataFrame:
    """Rejected lines of a load (typed lines with a ``reason``), one row per line."""
    return (lines.where(F.col("reason").isNotNull()).dropDuplicates(list(LINE_ORDER))
            .select("file_name", "row_idx", "order_id", F.col("product_raw").alias("product_id"),
                    F.col("quantity_raw").alias("quantity"), F.col("order_date_raw").alias("order_date"),
                    "reason", F.lit(load_id).cast("long").alias("load_id")))


RELEASED_STORAGE = WINNER_SCHEMA   # an order's line, and the load that ended its waiting


def _waiting(spark: SparkSession, warehouse: str, before: int | None = None) -> DataFrame:
    """Orders that wait for dimension data, as the loads before ``before`` leave them."""
    def rows(table: str, schema: StructType) -> DataFrame:
        return _rows(spark, warehouse, table, schema, before)

    over = rows("superseded", WINNER_SCHEMA).unionByName(rows("released", RELEASED_STORAGE)).select(
        F.col("order_id").alias("_id"), F.col("file_name").alias("_file"), F.col("row_idx").alias("_row"),
        F.col("load_id").alias("_load"))
    pending = rows("pending", PENDING_STORAGE)
    return pending.join(over, (F.col("id") == F.col("_id")) & (F.col("file_name") == F.col("_file"))
                        & (F.col("row_idx") == F.col("_row")) & (F.col("load_id") < F.col("_load")), "left_anti")


def _releasable(spark: SparkSession, warehouse: str, waiting: DataFrame, tried: int | None, saw: int) -> DataFrame:
    """Waiting orders whose missing customer or product came after load ``tried``,
    and the few that miss a store or supplier."""
    def arrived(name: str) -> DataFrame:
        ids = _read(spark, warehouse, name, _dim_storage_schema(name))
        return ids.where(F.col("load_id").between((tried or 0) + 1, saw)).select(F.col("id").alias("_id"))

    customers = waiting.where("missing = 'customer'").join(arrived("customer"), F.col("customer_id") == F.col("_id"), "left_semi")
    products = waiting.where("missing = 'product'").join(
        arrived("product"), F.col("product_key").cast("string") == F.col("_id"), "left_semi")
    return customers.unionByName(products).unionByName(waiting.where("missing IN ('store', 'supplier')"))


def _stored_facts(matched: DataFrame) -> DataFrame:
    """Matched winners as they are stored; ``load_id`` is a column of theirs."""
    cal = calendar_columns("order_date")
    return matched.where(F.col("missing").isNull()).select(
        F.col("order_id").alias("id"), "customer_id", "product_id", "store_id", "supplier_id",
        F.col("order_date").alias("date"), "quantity", "gender", "age", "occupation", "city_category",
        "stay_in_current_city_years", "marital_status", "product_category", "price",
        *[cal[c].alias(c) for c in ("day", "month", "quarter", "year", "is_weekend")],
        "supp_name", "store_name", F.col("file_name").alias("src_file"), F.col("row_idx").alias("src_row"), "load_id")


def _stored_pending(matched: DataFrame) -> DataFrame:
    return matched.where(F.col("missing").isNotNull()).select(
        F.col("order_id").alias("id"), *LINE_ORDER, "customer_id", "product_key", "quantity", "order_date",
        "landed_at", "missing", "load_id")


def typed_lines(raw_lines: DataFrame, also: tuple = ()) -> DataFrame:
    """Feed lines typed and checked, with the ``reason`` why a line cannot become a fact.

    Exact copies of a line are harmless to the winner choice, so the batch is
    not de-duplicated as a whole; only the (few) rejected lines are."""
    return feed_lines(raw_lines, distinct=False, also=also).withColumn("reason", feed_reject_reason())


@dataclass
class SmallBatch:
    """What one look at a batch's typed lines tells, for batches so small that one task takes them."""

    rejected: int
    blocks: list                    # blocks of the winners' index that its orders fall in, with lowest and highest id
    landed: tuple = (None, None)    # when the first and the last of its files landed, if known

    @classmethod
    def seen_in(cls, lines: DataFrame, landed: str) -> tuple[int, SmallBatch]:
        """How many typed lines there are, and the rest of what one look at them
        tells. ``landed`` is the column with the time at which a line's file landed."""
        valid = F.when(F.col("reason").isNull(), F.col("order_id"))
        found = lines.groupBy(F.when(valid.isNotNull(), order_index.block("order_id")).alias("block")).agg(
            F.min(valid), F.max(valid), F.count(F.lit(1)), F.min(landed), F.max(landed)).collect()
        times = [t for r in found for t in r[4:]]
        return sum(r[3] for r in found), cls(sum(r[3] for r in found if r[0] is None), [r for r in found if r[0] is not None],
                                             (min(times), max(times)) if times else (None, None))


def load_feed(spark: SparkSession, warehouse: str, raw_lines: DataFrame, dims: Dimensions | None = None,
              load_id: int | None = None, kind: str = "feed", aggregates: tuple = (),
              source: str | None = None) -> dict[str, int]:
    """Load one batch of raw feed lines; returns per-stage counts. See ``load_lines``."""
    return load_lines(spark, warehouse, typed_lines(raw_lines), dims, load_id, kind, aggregates, source)


def load_lines(spark: SparkSession, warehouse: str, lines: DataFrame, dims: Dimensions | None = None,
               load_id: int | None = None, kind: str = "feed", aggregates: tuple = (), source: str | None = None,
               history: LoadHistory | None = None, small: SmallBatch | None = None) -> dict[str, int]:
    """Load one batch of typed feed lines (``typed_lines``); returns per-stage counts.

    Invalid lines go to ``rejects``. Per order id
    the first valid line in (file name, line index) order is the winner, compared
    with the winners of earlier loads: a line that precedes an earlier winner
    supersedes it, any other line is a duplicate. Winners are matched to ``dims``
    (by default the warehouse's own): matches become facts, the rest waits. If
    dimension rows have arrived since the load before, the waiting orders that
    miss them are tried again. ``aggregates`` (``RunningAggregate``) get the
    load's partial sums.

    ``kind`` and ``source`` name the batch. A batch that has finished is loaded
    again with the inputs it had, dimensions included, and changes nothing.
    A job that loads many small batches hands on its ``history`` and what it knows of
    each (``small``), which spares most of the fixed cost of a load.
    """
    own_id = load_id is None    # nobody has written under an id just taken
    load = begin_load(spark, warehouse, kind, source, load_id, dims.as_of if dims else None, history)
    load.landed = small.landed if small else (None, None)
    if load.saw is None and not load.finished and dims is None:
        dims = read_dimensions(spark, warehouse)
        load.saw = dims.as_of
    elif load.saw is not None and (dims is None or dims.as_of != load.saw):
        dims = read_dimensions(spark, warehouse, as_of=load.saw)
    load_id, lid = load.load_id, F.lit(load.load_id).cast("long")

    valid = lines.where(F.col("reason").isNull())
    candidates = first_per_key(valid, ["order_id"], LINE_ORDER, WINNER_VALUES)
    prior = _earlier_winners(spark, warehouse, load.history, valid.select("order_id"), load_id, small and small.blocks)
    # Only the batch's own orders matter: filter the history by them before
    # reducing it, so the shuffle carries the batch's orders, not all orders.
    prior = prior.join(F.broadcast(valid.select("order_id")) if small else candidates.select("order_id"), "order_id", "left_semi")
    prior_best = first_per_key(prior, ["order_id"], LINE_ORDER, [])
    prior_best = prior_best.select("order_id", F.struct(*LINE_ORDER).alias("_prior"))
    judged = candidates.join(prior_best, "order_id", "left")
    new_winners = judged.where(F.col("_prior").isNull() | (F.struct(*LINE_ORDER) < F.col("_prior")))
    if small is None:   # a large batch is read again to find its hot keys
        new_winners = new_winners.persist(StorageLevel.MEMORY_AND_DISK)

    values = ["order_id", *LINE_ORDER, *WINNER_VALUES]
    to_match = new_winners.select(*values, F.lit(None).cast("string").alias("_missed"), "_prior")
    retry = load.saw is None or load.tried is None or load.saw > load.tried
    if retry:
        waiting = _waiting(spark, warehouse, load_id).drop("load_id")
        if load.saw is not None:
            waiting = _releasable(spark, warehouse, waiting, load.tried, load.saw)
        waiting = waiting.select(F.col("id").alias("order_id"), *LINE_ORDER, *WINNER_VALUES, F.col("missing").alias("_missed"),
                                 F.lit(None).cast(new_winners.schema["_prior"].dataType).alias("_prior"))
        to_match = to_match.unionByName(waiting.join(new_winners.select("order_id"), "order_id", "left_anti"))
    elif small:
        dims = dims.of(valid)
    matched = match_dimensions(to_match, dims)
    # An order that still misses the same dimension goes on waiting where it is.
    matched = matched.where(~F.col("missing").eqNullSafe(F.col("_missed")) | F.col("_missed").isNull())
    kept = matched.persist(StorageLevel.MEMORY_AND_DISK)
    # Outside of what is kept, whose compiled code thus serves every load.
    matched = kept.withColumn("load_id", lid)
    facts, new = _stored_facts(matched), F.col("_missed").isNull()
    superseded = matched.where(F.col("_prior").isNotNull()).select("order_id", "_prior.*", "load_id")

    # Stage counts are observed while the outputs are written: no extra jobs. The fact
    # write of a large batch runs alone first: it materialises the cached winners and
    # matches. A small batch takes longer to plan than to match, so whatever it will
    # surely write is written at once, and only the rest waits for the counts.
    seen, bad = Observation("matched"), Observation("rejected")
    watched = matched.observe(
        seen, F.count_if(F.col("missing").isNull()).alias("facts"), F.count_if(F.col("missing").isNotNull()).alias("pending"),
        F.count_if(new).alias("new_winners"), F.count("_prior").alias("superseded"), F.count_if(~new).alias("released"))
    sure = {"winners", "pending"} | ({"rejects"} if small.rejected else set()) if small else set()
    with ThreadPoolExecutor(max_workers=4 + len(aggregates)) as pool:
        running = [pool.submit(_write, _stored_facts(watched), warehouse, "fact", ["year", "load_id"], load_id)]
        tables = {"winners": matched.where(new).select("order_id", *LINE_ORDER, "load_id"), "superseded": superseded,
                  "pending": _stored_pending(matched),
                  "released": matched.where(~new).select("order_id", *LINE_ORDER, "load_id"),
                  "rejects": reject_rows(lines, load_id).observe(bad, F.count(F.lit(1)).alias("rows"))}
        running += [pool.submit(_write, tables[name], warehouse, name, ["load_id"], load_id) for name in sure]
        sums = _partials(spark, warehouse, facts, None, load_id, aggregates)
        if small:
            running += [pool.submit(_write, *write) for write in sums]
        for written in running:
            written.result()
    found = seen.get
    counts = {name: int(found.get(name, 0)) for name in ("new_winners", "superseded", "facts", "pending", "released")}
    rows_of = {"winners": counts["new_winners"], "rejects": small.rejected if small else None,
               "superseded": counts["superseded"], "pending": counts["pending"], "released": counts.pop("released")}
    # An empty table is written only where an unfinished run may have left rows.
    writes = [(tables[name], warehouse, name, ["load_id"], load_id) for name, rows in rows_of.items()
              if name not in sure and (rows != 0 or not (own_id or load.finished))]
    rejected = "rejects" in sure or any(table == "rejects" for _, _, table, _, _ in writes)
    if counts["superseded"]:
        writes += _partials(spark, warehouse, facts, superseded, load_id, aggregates)
    elif not small:
        writes += sums
    _write_all(writes, concurrent=True)
    counts = {"rejected": int(bad.get.get("rows", 0)) if rejected else 0} | counts
    _log_load(spark, warehouse, load, counts)
    kept.unpersist()
    new_winners.unpersist()
    return counts


def load_feed_batches(spark: SparkSession, warehouse: str, raw_lines: DataFrame, batch_of,
                      kind: str = "feed") -> DataFrame:
    """Load a run of batches (daily landings, say) in one pass, each as a load of
    its own, with the outcome of loading them one after another in order.

    ``batch_of`` is a column that names each line's batch; batches are taken in
    ascending order, and there are few enough to list. Each can be loaded again
    alone by ``load_feed`` with the same ``kind`` and its name as ``source``. Batches
    that have finished are loaded again as well, with the inputs they had, and
    change nothing. Returns batch and load_id.

    Waiting orders are tried first, in a load of their own, if dimension rows
    have arrived since the last load.
    """
    create_warehouse(spark, warehouse)
    lines = feed_lines(raw_lines, distinct=False).withColumns({"reason": feed_reject_reason(), "batch": batch_of})
    batches = lines.where(F.col("batch").isNotNull()).select("batch").distinct().orderBy("batch")
    names = [(b, str(b)) for b, in batches.collect()]
    known = {r["source"]: r for r in load_log(spark, warehouse).where(F.col("kind") == kind).collect()} if names else {}
    new = [b for b, name in names if name not in known]
    ids = [(b, known[name]["load_id"], known[name]["saw"]) for b, name in names if name in known]
    log_rows = None
    if new:
        dims = read_dimensions(spark, warehouse)
        last = load_log(spark, warehouse).where(F.col("kind") != "master").agg(F.max(F.struct("load_id", "saw"))).first()[0]
        if last is not None and (last["saw"] or 0) < dims.as_of:
            load_feed(spark, warehouse, spark.createDataFrame([], schemas.PURCHASE_FEED), dims, kind="retry")
        state = load_log(spark, warehouse).agg(F.max("load_id"), F.count(F.lit(1))).first()
        first, log_rows = _take_ids(spark, warehouse, (state[0] or 0) + 1, len(new), kind), state[1]
        ids += [(b, load_id, dims.as_of) for load_id, b in enumerate(new, first)]
    schema = StructType([StructField("batch", lines.schema["batch"].dataType), StructField("load_id", LongType()),
                         StructField("saw", LongType())])
    for saw in sorted({i[2] for i in ids}):   # one, unless dimension rows came between the batches' first loads
        part = spark.createDataFrame([i for i in ids if i[2] == saw], schema)
        of_new = [i for i in ids if i[2] == saw and i[0] in set(new)]
        _load_pass(spark, warehouse, lines.join(F.broadcast(part.drop("saw")), "batch"), part, saw, kind,
                   log_rows if of_new else None)
    return spark.createDataFrame(ids, schema).drop("saw")


def _load_pass(spark: SparkSession, warehouse: str, lines: DataFrame, batches: DataFrame, saw: int, kind: str,
               log_rows: int | None) -> None:
    """Load typed lines with their ``load_id`` against the dimensions as of load ``saw``.

    An order's lines are reduced to one per load before the window over its
    loads, which also holds the winners of loads outside this pass. A load brings
    a new winner exactly when its first line precedes all those of earlier ones.
    """
    ids = [r["load_id"] for r in batches.collect()]
    rejects = (lines.where(F.col("reason").isNotNull()).dropDuplicates(["load_id", *LINE_ORDER])
               .select("file_name", "row_idx", "order_id", F.col("product_raw").alias("product_id"),
                       F.col("quantity_raw").alias("quantity"), F.col("order_date_raw").alias("order_date"),
                       "reason", "load_id"))
    candidates = first_per_key(lines.where(F.col("reason").isNull()), ["order_id", "load_id"], LINE_ORDER, WINNER_VALUES)
    others = _rows(spark, warehouse, "winners", WINNER_SCHEMA, max(ids))
    others = others.join(F.broadcast(batches.select("load_id")), "load_id", "left_anti")
    seq = candidates.withColumn("_own", F.lit(True)).unionByName(others.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    line = F.struct(*LINE_ORDER)
    before = Window.partitionBy("order_id").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    new_winners = (seq.withColumn("_before", F.min(line).over(before))
                   .where(F.col("_own") & (F.col("_before").isNull() | (line < F.col("_before")))).drop("_own")
                   .persist(StorageLevel.MEMORY_AND_DISK))
    superseded = new_winners.where(F.col("_before").isNotNull()).select("order_id", "_before.*", "load_id")
    matched = match_dimensions(new_winners.drop("_before"), read_dimensions(spark, warehouse, as_of=saw)).persist(
        StorageLevel.MEMORY_AND_DISK)
    tables = {"facts": _stored_facts(matched), "rejected": rejects, "superseded": superseded,
              "new_winners": new_winners.select("order_id", *LINE_ORDER, "load_id"), "pending": _stored_pending(matched)}
    pass_id = f"{min(ids)}-{max(ids)}"

    def write(stage: str, table: str, *partition_by: str) -> None:
        writer = tables[stage].write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(f"{_path(warehouse, f'passes/{table}')}/pass_id={pass_id}")

    write("facts", "fact", "year")
    for stage, table in (("rejected", "rejects"), ("new_winners", "winners"), ("superseded", "superseded"), ("pending", "pending")):
        write(stage, table)

    counts = [df.select("load_id", F.lit(stage).alias("_stage")) for stage, df in tables.items()]
    counts = reduce(DataFrame.unionByName, counts).groupBy("load_id").pivot("_stage", list(STAGE_COUNTS)).count()
    rows = batches.join(counts, "load_id", "left").select(
        "load_id", F.lit(kind).alias("kind"), F.lit(_now()).alias("finished_at"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in STAGE_COUNTS],
        F.col("batch").cast("string").alias("source"), "saw", F.col("saw").alias("tried"),
        F.lit(pass_id).alias("pass_id"), *[F.lit(None).cast("timestamp").alias(c) for c in ("landed_first", "landed_last")])
    _write_log(spark, warehouse, rows, pass_id, log_rows)
    matched.unpersist()
    new_winners.unpersist()


# --- running aggregates ----------------------------------------------------------------

class RunningAggregate:
    """A sum-style aggregate of the fact table kept current load by load.

    Each load writes the partial sums of the fact rows it appended, minus those
    of fact rows it superseded, into its own partition; the current value is the
    sum of the partials of logged loads. A replayed load rewrites its partition,
    so no fact is ever counted twice, and late facts simply add to their own
    (old) group: there is no watermark and nothing is dropped.
    """

    def __init__(self, name: str, keys: dict, sums: dict):
        self.name = name
        self.keys = keys    # output column -> function building the key Column
        self.sums = sums    # output column -> function building the summed Column

    def partial(self, facts: DataFrame, sign: int, by: tuple = ()) -> DataFrame:
        revenue = F.col("price") * F.col("quantity")
        aggs = [(F.sum(expr()) * sign).alias(name) for name, expr in self.sums.items()]
        aggs += [(F.count(F.lit(1)) * sign).alias("_rows"), (F.count(revenue) * sign).alias("_priced")]
        return facts.groupBy(*by, *[c().alias(k) for k, c in self.keys.items()]).agg(*aggs)

    def read(self, spark: SparkSession, warehouse: str) -> DataFrame:
        """Current value: one row per group that still holds fact rows."""
        path = _path(warehouse, f"agg_{self.name}")
        if not _exists(spark, path):
            raise FileNotFoundError(path)
        partials = spark.read.parquet(path).join(logged_loads(spark, warehouse), "load_id", "left_semi")
        total = partials.groupBy(*self.keys).agg(
            *[F.sum(c).alias(c) for c in self.sums], F.sum("_rows").alias("_rows"),
            F.sum("_priced").alias("_priced"))
        return total.where(F.col("_rows") > 0)


def _partials(spark: SparkSession, warehouse: str, facts: DataFrame, superseded: DataFrame | None,
              load_id: int, aggregates: tuple) -> list[tuple]:
    """Writes of a load's partial sums; ``superseded`` is None if it replaced no earlier line."""
    if superseded is not None and aggregates:
        gone = superseded.select(F.col("order_id").alias("id"), F.col("file_name").alias("src_file"),
                                 F.col("row_idx").alias("src_row"))
        stored = _rows(spark, warehouse, "fact", FACT_STORAGE, load_id)
        removed = stored.join(gone, ["id", "src_file", "src_row"], "left_semi")
    writes = []
    for agg in aggregates:
        part = agg.partial(facts, 1)
        if superseded is not None:
            part = part.unionByName(agg.partial(removed, -1))
        writes.append((part.withColumn("load_id", F.lit(load_id).cast("long")), warehouse, f"agg_{agg.name}",
                       ["load_id"], load_id))
    return writes


def catch_up_aggregates(spark: SparkSession, warehouse: str, aggregates: tuple) -> None:
    """Write the partial sums that logged loads lack, such as those of a backfill
    that kept no aggregates. Loads that have theirs are left alone."""
    feed_loads = load_log(spark, warehouse).where(F.col("kind") != "master").select("load_id")
    line = ["id", "src_file", "src_row"]
    for agg in aggregates:
        path = _path(warehouse, f"agg_{agg.name}")
        have = _read(spark, warehouse, f"agg_{agg.name}", StructType([StructField("load_id", LongType())]))
        lacking = feed_loads.join(have.distinct(), "load_id", "left_anti")
        if lacking.isEmpty():
            continue
        stored = _rows(spark, warehouse, "fact", FACT_STORAGE)
        gone = _rows(spark, warehouse, "superseded", WINNER_SCHEMA).join(lacking, "load_id", "left_semi").select(
            F.col("order_id").alias("id"), F.col("file_name").alias("src_file"), F.col("row_idx").alias("src_row"),
            "load_id")
        added = agg.partial(stored.join(lacking, "load_id", "left_semi"), 1, ("load_id",))
        removed = agg.partial(stored.drop("load_id").join(gone, line), -1, ("load_id",))
        (added.unionByName(removed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(path))


# --- type-2 history tables -------------------------------------------------------------

def _history_schema(spark: SparkSession, warehouse: str, table: str) -> StructType | None:
    """Columns of a stored history, from whichever merges have written it; None if none has."""
    for folder in (table, f"passes/{table}"):
        if _exists(spark, _path(warehouse, folder)):
            fields = {f.name: f for f in spark.read.parquet(_path(warehouse, folder)).schema}
            return StructType([*[f for n, f in fields.items() if n not in ("load_id", "pass_id")],
                               StructField("load_id", LongType())])
    return None


def read_history(spark: SparkSession, warehouse: str, table: str, before: int | None = None) -> DataFrame:
    """A stored type-2 history: per (id, version) the row of the newest logged
    load (a later merge rewrites a version to close it)."""
    schema = _history_schema(spark, warehouse, table)
    if schema is None:
        return None
    rows = _rows(spark, warehouse, table, schema, before)
    value_cols = [c for c in rows.columns if c not in ("id", "version", "load_id")]
    newest = first_per_key(rows.withColumn("_newest", -F.col("load_id")), ["id", "version"], ["_newest"],
                           value_cols)
    return newest.drop("_newest")


def merge_history(spark: SparkSession, warehouse: str, table: str, lines: DataFrame, key: str,
                  attrs: list[str], load_id: int | None = None, id_type: str | None = None,
                  source: str | None = None) -> int:
    """Merge one delivery's accepted lines into a stored type-2 history.

    ``lines`` holds ``key``, ``file_name``, ``row_idx``, ``received_at`` and
    ``attrs``. Each key's open version is followed by the delivery's lines
    (deliveries arrive in order); a line that changes an attribute opens a new
    version and closes the previous one (valid_to = the new valid_from,
    is_current false). The load writes the new versions and the closed copies;
    nothing else is rewritten. ``id_type`` casts the key into the stored id
    (for example 'string' for product ids); ``source`` is noted in the load log. Returns the number of rows written.
    """
    key_type = lines.schema[key].dataType
    load = begin_load(spark, warehouse, "master", source, load_id)
    load_id = load.load_id
    current = read_history(spark, warehouse, table, before=load_id)
    per_file = (lines.groupBy(key, "file_name")
                .agg(F.min(F.struct("row_idx", "received_at", *attrs)).alias("_l"))
                .select(key, "file_name", "_l.received_at", *[f"_l.{a}" for a in attrs],
                        F.lit(None).cast("int").alias("_base")))
    keys = per_file.select(F.col(key).alias("_k")).distinct()
    if current is not None:
        open_rows = (current.where("is_current")
                     .join(keys, F.col("id").cast(key_type) == F.col("_k"), "left_semi")
                     .select(F.col("id").cast(key_type).alias(key), F.lit("").alias("file_name"),
                             F.col("valid_from").alias("received_at"), *attrs,
                             F.col("version").alias("_base")))
        seq = open_rows.unionByName(per_file)
    else:
        seq = per_file
    # The stored open version comes first, the lines follow in file order.
    order = Window.partitionBy(key).orderBy(F.col("_base").asc_nulls_last(), "file_name")
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(order))
    marked = seq.withColumn("_pos", F.row_number().over(order)).withColumn("_changed", changed)
    opened = marked.where((F.col("_pos") == 1) | F.col("_changed"))
    base = F.max("_base").over(Window.partitionBy(key))
    number = F.row_number().over(order)
    nxt = F.lead("received_at").over(order)
    out = opened.select(
        (F.col(key).cast(id_type) if id_type else F.col(key)).alias("id"),
        F.when(base.isNotNull(), base + number - 1).otherwise(number).cast("int").alias("version"),
        *attrs, F.col("received_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"))
    written = Observation(f"{table}_rows")
    _write(out.observe(written, F.count(F.lit(1)).alias("rows")), warehouse, table, ["load_id"], load_id)
    _log_load(spark, warehouse, load)
    return int(written.get.get("rows", 0))


def merge_deliveries(spark: SparkSession, warehouse: str, table: str, lines: DataFrame, key: str,
                     attrs: list[str], id_type: str | None = None) -> int:
    """Merge every delivery (file) of ``lines`` that the stored history ``table``
    does not hold yet, in one pass, each as a load of its own, with the outcome of
    merging them one after another in file order. Returns how many were merged.

    A version is stored by the load of the delivery that opened it and again,
    closed, by the load of the one that replaced it. The load log names the
    delivery of each load; a pass that stops before its end has merged none."""
    create_warehouse(spark, warehouse)
    done = load_log(spark, warehouse).where(F.col("kind") == "master").select(F.col("source").alias("_source"))
    source = F.concat(F.lit(f"{table}:"), "file_name")
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    new = (lines.select("file_name").distinct().join(done, source == F.col("_source"), "left_anti")
           .orderBy("file_name").collect())   # one name per delivery file
    if new:
        state = logged_loads(spark, warehouse).agg(F.max("load_id"), F.count(F.lit(1))).first()
        first = _take_ids(spark, warehouse, (state[0] or 0) + 1, len(new), f"master {table}")
        deliveries = spark.createDataFrame([(name, load_id) for load_id, (name,) in enumerate(new, first)],
                                           "file_name string, load_id long")
        rows = _merged_versions(lines.join(F.broadcast(deliveries), "file_name"),
                                read_history(spark, warehouse, table, before=first), key, attrs, id_type)
        pass_id = f"{first}-{first + len(new) - 1}"
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{_path(warehouse, f'passes/{table}')}/pass_id={pass_id}")
        logged = {"load_id": F.col("load_id"), "kind": F.lit("master"), "finished_at": F.lit(_now()),
                  "source": source, "pass_id": F.lit(pass_id)}
        log = deliveries.select(*[logged.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LOAD_LOG_SCHEMA])
        _write_log(spark, warehouse, log, pass_id, state[1])
    lines.unpersist()
    return len(new)


def _merged_versions(lines: DataFrame, current: DataFrame | None, key: str, attrs: list[str],
                     id_type: str | None) -> DataFrame:
    """What merging the deliveries of ``lines`` (each with its ``load_id``) one after
    another adds to the history ``current``: every version that a load opens, and
    every version that a load replaces, closed."""
    stored_type = id_type or lines.schema[key].dataType
    seq = (lines.groupBy(F.col(key).cast(stored_type).alias("id"), "load_id")
           .agg(F.min(F.struct("row_idx", "received_at", *attrs)).alias("_l"))
           .select("id", "load_id", F.col("_l.received_at").alias("valid_from"), *[f"_l.{a}" for a in attrs],
                   F.lit(None).cast("int").alias("_base")))
    if current is not None:
        # The open version has no load here: it comes first and isn't opened again.
        seq = seq.unionByName(current.where("is_current").join(seq.select("id"), "id", "left_semi").select(
            "id", F.lit(None).cast("long").alias("load_id"), "valid_from", *attrs, F.col("version").alias("_base")))
    order = Window.partitionBy("id").orderBy(F.col("load_id").asc_nulls_first())
    values = F.struct(*attrs)
    first = F.row_number().over(order) == 1
    opened = (seq.withColumn("_opens", first | ~values.eqNullSafe(F.lag(values).over(order))).where("_opens")
              .withColumns({"version": (F.coalesce(F.first("_base").over(order), F.lit(1))
                                        + F.row_number().over(order) - 1).cast("int"),
                            "valid_to": F.lead("valid_from").over(order), "_closed_by": F.lead("load_id").over(order)}))

    def stored(load: str, valid_to: Column) -> Column:
        return F.struct(F.col(load).alias("load_id"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))

    states = F.array(stored("load_id", F.lit(None).cast("timestamp")), stored("_closed_by", F.col("valid_to")))
    return (opened.withColumn("_state", F.explode(states)).where(F.col("_state.load_id").isNotNull())
            .select("id", "version", *attrs, "valid_from", "_state.valid_to", "_state.is_current", "_state.load_id"))


def register_views(spark: SparkSession, warehouse: str, prefix: str = "") -> list[str]:
    """Expose the warehouse to Spark SQL as temporary views (fact, the four
    dimensions, pending, rejects, load_log), each showing logged loads only."""
    views = {"fact": read_fact(spark, warehouse), "pending": read_pending(spark, warehouse),
             "rejects": read_rejects(spark, warehouse), "load_log": load_log(spark, warehouse)}
    for name in DIMENSION_TABLES:
        views[name] = read_dimension(spark, warehouse, name)
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return sorted(prefix + n for n in views)


def _sql_views(warehouse: str, database: str = "") -> dict[str, str]:
    """Queries over the stored files that hide unfinished loads, replaced lines and
    storage columns. They list the files anew each time, so they show later loads."""
    def files(table: str) -> str:
        return f"parquet.`{_path(warehouse, table)}`"

    log = files("load_log")
    finished = f"load_id IN (SELECT load_id FROM {log} WHERE pass_id IS NULL)"

    def rows(table: str, columns: str) -> str:
        return f"""(SELECT {columns} FROM {files(table)} WHERE {finished} UNION ALL
            SELECT {columns} FROM {files('passes/' + table)} p
            WHERE EXISTS (SELECT 1 FROM {log} l WHERE l.load_id = p.load_id AND l.pass_id = p.pass_id)
            AND NOT EXISTS (SELECT 1 FROM {log} l WHERE l.load_id = p.load_id AND l.pass_id IS NULL))"""

    validity = [name for name, _, _ in schemas.VALIDITY]
    views = {name: f"SELECT {', '.join([*DIM_SCHEMAS[name].fieldNames(), *validity])} FROM {files(name)} "
                   f"WHERE {finished}" for name in DIMENSION_TABLES}
    views["transaction_fact"] = f"""
        SELECT {', '.join(schemas.FACT_COLUMNS)} FROM {rows('fact', ', '.join([*schemas.FACT_COLUMNS, 'src_file', 'src_row']))} f
        LEFT ANTI JOIN {rows('superseded', 'order_id, file_name, row_idx')} s
        ON s.order_id = f.id AND s.file_name = f.src_file AND s.row_idx = f.src_row"""
    views["store_quarterly_sales"] = f"""
        SELECT store_id, concat('Q', quarter) AS q, CAST(sum(price * quantity) AS DECIMAL(31,2)) AS quarterly_sales
        FROM {database}transaction_fact GROUP BY store_id, quarter"""
    return views


def _fill_missing_tables(spark: SparkSession, warehouse: str) -> None:
    """Give every table that SQL reads a file with its columns, if no load has written one."""
    tables = {name: _dim_storage_schema(name) for name in DIMENSION_TABLES} | {"fact": FACT_STORAGE, "superseded": WINNER_SCHEMA}
    for table, schema in tables.items():
        try:
            spark.read.parquet(_path(warehouse, table))
        except AnalysisException:
            _write(spark.createDataFrame([], schema), warehouse, table, ["load_id"], 0)
    for table in ("fact", "superseded"):
        path = _path(warehouse, f"passes/{table}")
        if not _exists(spark, path):
            spark.createDataFrame([], tables[table]).write.parquet(f"{path}/pass_id=none")


def publish_sql(spark: SparkSession, warehouse: str, database: str) -> list[str]:
    """Publish the warehouse in the session's catalog, for any later session that
    shares it: the four dimensions, ``transaction_fact`` and the quarterly sales
    of each store. Returns their names. Publishing again changes nothing."""
    _fill_missing_tables(spark, warehouse)
    views = _sql_views(warehouse, f"{database}.")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    return list(views)


def attach_sql(spark: SparkSession, location: str) -> list[str]:
    """Make the tables of the warehouse at ``location`` known to this session by
    name, as ``publish_sql`` does for a shared catalog. A new application needs
    nothing but the location. Returns the names."""
    warehouse = open_warehouse(spark, location)
    _fill_missing_tables(spark, warehouse)
    views = _sql_views(warehouse)
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return list(views)
