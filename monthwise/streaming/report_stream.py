"""Keeping monthly facts and regional totals current while CSV report rows stream in.

Rows of the report matrix arrive in micro-batches in any order, and one
delivery's rows may span batches. Which delivery of a file is current is
decided by `(received_at, delivery_id)`, never by arrival order, so every
micro-batch:

1. finds the partitions that its rows touch: a report year and one of 64 buckets of facilities;
2. merges its rows into those that are current there, and stores the result as `current/batch=<id>`, one
   set of rows for each partition, without replaced deliveries and repeated rows;
3. recomputes the results of exactly these partitions, and overwrites only them in the output table (dynamic
   partition overwrite). Each has a marker row besides its results, so that one that has become empty is
   overwritten too;
4. notes in `heads/batch=<id>` which batch holds the current rows of every partition.

A micro-batch therefore reads each touched partition once, however many batches came before. It starts from the heads of
the batch before it, so one that is replayed after a failure never double counts. Rows that a later batch has replaced are
removed once no replay can ask for them; those from before a restart stay, and may be deleted while the stream is stopped.

Progress is kept in the stream's checkpoint, so the job can be stopped at
any batch boundary and restarted without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.expressions import year_from_source
from monthwise.operators.deliveries import current_rows
from monthwise.operators.efficiency import monthly_efficiency
from monthwise.operators.facts import build_monthly_facts, read_monthly_facts
from monthwise.operators.regional import regional_monthly_indicators
from monthwise.sources.tables import remove_own

BUCKETS = 64
HEADS_SCHEMA = "year int, bucket int, head long"
REGIONAL_SCHEMA = (
    "region string, date date, sites bigint, consultants double, consultations double, pooled_efficiency double"
)
REGIONAL_COLUMNS = ["region", "date", "sites", "consultants", "consultations", "pooled_efficiency"]


class ReportStream:
    """State folders of one streaming upkeep job below `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.current = f"{self.root}/current"
        self.heads = f"{self.root}/heads"
        self.checkpoint = f"{self.root}/checkpoint"
        self.facts_path = f"{self.root}/monthly_facts"
        self.regional_path = f"{self.root}/regional_totals"
        self._written: set[int] = set()  # batches whose rows this object has stored

    def _heads_before(self, batch_id: int) -> dict[tuple[int, int], int]:
        """Which batch holds the current rows of each (year, bucket) when `batch_id` starts; at most 64 for each report year."""
        for k in range(batch_id - 1, -1, -1):  # the batch before, unless its number was left out
            if _exists(self.spark, f"{self.heads}/batch={k}"):
                rows = self.spark.read.schema(HEADS_SCHEMA).parquet(f"{self.heads}/batch={k}").collect()
                return {(r.year, r.bucket): r.head for r in rows}
        return {}

    def _rows(self, schema, heads: dict[tuple[int, int], int]) -> DataFrame:
        """The stored rows of the given partitions, each read from the one folder that holds it."""
        folders = [f"{self.current}/batch={k}/year={year}/bucket={bucket}" for (year, bucket), k in sorted(heads.items())]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _upsert(self, batch: DataFrame, batch_id: int, results) -> None:
        """Merge the rows, let `results(heads, touched)` write what follows from them, then note the new heads."""
        bucket = F.pmod(F.xxhash64("site_code"), F.lit(BUCKETS)).cast("int")
        place = {"year": year_from_source("source"), "bucket": bucket}
        found = batch.select(place["year"].alias("year"), bucket.alias("bucket")).where("year is not null").distinct()
        touched = sorted((r.year, r.bucket) for r in found.collect())
        before = self._heads_before(batch_id)
        if touched:
            earlier = self._rows(batch.schema, {key: before[key] for key in touched if key in before})
            merged = current_rows(earlier.unionByName(batch), ["row_idx"]).select(*batch.columns)
            placed = merged.withColumns(place).where("year is not null").hint("rebalance", "year", "bucket")
            placed.write.mode("overwrite").partitionBy("year", "bucket").parquet(f"{self.current}/batch={batch_id}")
            self._written.add(batch_id)
        heads = before | dict.fromkeys(touched, batch_id)
        if touched:
            results(heads, touched)
        rows = [(year, bucket, k) for (year, bucket), k in heads.items()]
        self.spark.createDataFrame(rows, HEADS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.heads}/batch={batch_id}")
        self._remove_replaced(batch_id, before)

    def _remove_replaced(self, batch_id: int, before: dict[tuple[int, int], int]) -> None:
        """Remove what this object stored and the batch before had replaced: that one is complete, and is not replayed."""
        for (year, bucket), k in self._heads_before(batch_id - 1).items():
            if k in self._written and before[year, bucket] != k:
                remove_own(self.spark, f"{self.current}/batch={k}/year={year}/bucket={bucket}")

    def upsert_facts(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: merge the rows, recompute the facts of the touched partitions, overwrite them."""
        def results(heads, touched) -> None:
            facts = build_monthly_facts(self._rows(batch.schema, {key: heads[key] for key in touched}))
            bucket = F.pmod(F.xxhash64("site_code"), F.lit(BUCKETS)).cast("int")
            markers = self.spark.createDataFrame(touched, "year int, bucket int")
            (facts.withColumn("bucket", bucket).unionByName(markers, allowMissingColumns=True)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("year", "bucket").parquet(self.facts_path))

        self._upsert(batch, batch_id, results)

    def upsert_regional(self, facilities: DataFrame):
        """The foreachBatch body that recomputes the regional totals of every touched year."""
        def body(batch: DataFrame, batch_id: int) -> None:
            def results(heads, touched) -> None:
                years = {year for year, _ in touched}
                rows = self._rows(batch.schema, {key: k for key, k in heads.items() if key[0] in years})
                reg = regional_monthly_indicators(monthly_efficiency(build_monthly_facts(rows)), facilities)
                markers = self.spark.createDataFrame([(year,) for year in sorted(years)], "year int")
                (reg.withColumn("year", F.year("date")).unionByName(markers, allowMissingColumns=True)
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("year").parquet(self.regional_path))

            self._upsert(batch, batch_id, results)
        return body

    def run(self, stream: DataFrame, body, available_now: bool = True):
        """Run the upkeep over `stream`; with `available_now` it stops once the input is drained."""
        w = stream.writeStream.foreachBatch(body).option("checkpointLocation", self.checkpoint)
        w = w.trigger(availableNow=True) if available_now else w
        q = w.start()
        q.awaitTermination()
        return q

    def facts(self) -> DataFrame:
        return read_monthly_facts(self.spark, self.facts_path).where("service is not null")

    def regional(self) -> DataFrame:
        df = self.spark.read.schema(REGIONAL_SCHEMA).parquet(self.regional_path)
        return df.where("date is not null").select(*REGIONAL_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written there to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def matrix_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report matrix rows read as a stream of parquet files: a folder, a glob, or a single file."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?[") or _is_dir(spark, path):
        return r.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return r.option("pathGlobFilter", name).parquet(parent)


def stream_monthly_facts(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Drain `stream` into a monthly fact table kept under `root`; return the table."""
    rs = ReportStream(spark, root)
    rs.run(stream, rs.upsert_facts)
    return rs.facts()


def stream_regional_totals(spark: SparkSession, stream: DataFrame, facilities: DataFrame, root: str) -> DataFrame:
    """Drain `stream` into a regional monthly totals table kept under `root`; return the table."""
    rs = ReportStream(spark, root)
    rs.run(stream, rs.upsert_regional(facilities))
    return rs.regional()
