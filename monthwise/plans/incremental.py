"""Keeping the monthly fact table current as new deliveries arrive, without rebuilding it.

The stored state is one contribution per report file: the monthly values of
its current delivery, `(source, delivery_id, received_at, site_code, service,
year, month, value)`. The fact table is the sum of the contributions, so an
upsert keyed by source is exact: a newer delivery of a file replaces that
file's whole contribution (values it no longer carries disappear), a new file
adds one, and a delivery that is not newer than the stored one changes
nothing, which makes a repeated merge idempotent. State and facts are stored
by report year. A file belongs to one year, so a merge writes new versions of the
years it touches and leaves all others as they are; nothing is rewritten in
place while it is being read. Versions that the same object wrote are removed once
they are replaced; those of earlier runs stay, so that their readers can finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators.deliveries import current_deliveries
from monthwise.operators.facts import FACT_COLUMNS, FACT_SCHEMA, monthly_values
from monthwise.functions.expressions import clean_label, has_label, with_calendar, year_from_source
from monthwise.sources.tables import remove_own

CONTRIBUTION_COLUMNS = ["source", "delivery_id", "received_at", "site_code", "service", "year", "month", "value"]
CONTRIBUTION_SCHEMA = (
    "source string, delivery_id bigint, received_at timestamp_ntz, site_code string, service string, "
    "month int, value double, year int"
)


def source_contributions(matrix: DataFrame) -> DataFrame:
    """Monthly values of each file's current delivery among `matrix` rows."""
    cur = current_deliveries(matrix).select("source", "delivery_id")
    rows = matrix.join(cur, ["source", "delivery_id"], "left_semi").dropDuplicates(["delivery_id", "row_idx"])
    rows = rows.withColumn("year", year_from_source("source"))
    rows = rows.where(has_label("service") & F.col("year").isNotNull()).withColumn("service", clean_label("service"))
    vals = monthly_values(rows, ["source", "delivery_id", "received_at", "site_code", "service", "year"])
    out = vals.groupBy(*CONTRIBUTION_COLUMNS[:-1]).agg(F.sum("value").alias("value"))
    return out.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def delivery_registry(matrix: DataFrame) -> DataFrame:
    """(source, delivery_id, received_at) of each file's newest delivery among `matrix` rows, content or not."""
    return current_deliveries(matrix).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def merge_registry(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each file's newest delivery over both registries (latest received_at, then larger delivery_id)."""
    both = stored.unionByName(incoming)
    newest = both.groupBy("source").agg(F.max(F.struct("received_at", "delivery_id")).alias("v"))
    return newest.select("source", F.col("v.delivery_id").alias("delivery_id"), F.col("v.received_at").alias("received_at"))


def merge_contributions(stored: DataFrame, incoming: DataFrame, registry: DataFrame) -> DataFrame:
    """Upsert keyed by source: keep only contributions of each file's newest delivery."""
    kept = stored.unionByName(incoming).join(registry.select("source", "delivery_id"), ["source", "delivery_id"],
                                              "left_semi")
    # The same delivery may sit on both sides after a repeated merge; keep one copy.
    return kept.dropDuplicates(["source", "delivery_id", "service", "month"])


def facts_from_contributions(contrib: DataFrame) -> DataFrame:
    """The monthly fact table as the sum of the stored contributions."""
    agg = contrib.groupBy("site_code", "service", "year", "month").agg(F.sum("value").alias("value"))
    return with_calendar(agg).select(*FACT_COLUMNS)


REGISTRY_SCHEMA = "source string, delivery_id bigint, received_at timestamp_ntz"
COMMIT_SCHEMA = (
    "version int, batch string, deliveries bigint, added bigint, changed bigint, removed bigint, facts bigint, total double, "
    "years map<int, struct<version int, facts bigint, total double>>"
)


class IncrementalFacts:
    """A monthly fact table stored under `root`, with a version for each report year.

    Besides the facts it holds the delivery registry (newest delivery per file, one narrow row each), the contributions
    of those deliveries, which the facts are summed from, and a record of every merge. The record names the versions that
    belong together and is written last, so a merge that fails part of the way leaves the table as it was. Opening the folder
    again, in this session or any later one, continues from the last record.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: set[str] = set()  # only what this object wrote is ever removed
        last = self.commits().orderBy(F.desc("version")).first() if self._exists("commits") else None
        self.version = last["version"] if last else 0
        self.years: dict[int, tuple] = {y: tuple(v) for y, v in last["years"].items()} if last else {}

    def _exists(self, part: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{part}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def commits(self) -> DataFrame:
        """One row per merge: its batch and deliveries, how many facts it added, changed and removed, and the table after it."""
        if not self._exists("commits"):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/commits")

    def _path(self, part: str, version: int, year: int | None = None) -> str:
        return f"{self.root}/{part}/version={version}" + (f"/year={year}" if year is not None else "")

    def _read(self, part: str, schema: str, years) -> DataFrame:
        paths = [self._path(part, self.years[y][0], y) for y in sorted(years) if y in self.years]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{part}").parquet(*paths).drop("version")

    def _registry(self) -> DataFrame:
        if not self.version:
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self._path("registry", self.version))

    def _write(self, df: DataFrame, part: str, version: int, schema: str) -> DataFrame:
        """Write one version of a part by year; what an interrupted merge left of the same version is overwritten."""
        path = self._path(part, version)
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def initialize(self, matrix: DataFrame) -> None:
        """Build and store the table from a first set of report rows."""
        self.merge(matrix)

    def merge(self, matrix: DataFrame, batch: str | None = None) -> None:
        """Upsert the deliveries among `matrix` rows into the stored table.

        A `batch` that the table has a record of is not merged again.
        """
        if batch is not None and self.commits().where(F.col("batch") == batch).head(1):
            return
        years, version = report_years(matrix), self.version + 1
        registry = merge_registry(self._registry(), delivery_registry(matrix))
        registry.write.mode("overwrite").parquet(self._path("registry", version))
        registry = self.spark.read.schema(REGISTRY_SCHEMA).parquet(self._path("registry", version))
        merged = merge_contributions(
            self._read("contributions", CONTRIBUTION_SCHEMA, years).select(*CONTRIBUTION_COLUMNS),
            source_contributions(matrix).select(*CONTRIBUTION_COLUMNS),
            registry,
        )
        merged = self._write(merged, "contributions", version, CONTRIBUTION_SCHEMA)
        before = self._read("facts", FACT_SCHEMA, years)
        after = self._write(facts_from_contributions(merged), "facts", version, FACT_SCHEMA)

        now = {r["year"]: (version, r["n"], r["total"]) for r in after.groupBy("year").agg(F.count("*").alias("n"), F.sum("value").alias("total")).collect()}
        kept = {y: v for y, v in self.years.items() if y not in years} | now
        change = fact_changes(before, after).first()
        row = (
            version, batch, matrix.select("delivery_id").distinct().count(), *change,
            sum(v[1] for v in kept.values()), float(sum(v[2] for v in kept.values())), kept,
        )
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self._path("commits", version))
        replaced = [self._path(p, v[0], y) for y, v in self.years.items() if y in years for p in ("contributions", "facts")]
        replaced += [self._path("registry", self.version)]
        self._made |= {self._path(p, version, y) for y in now for p in ("contributions", "facts")} | {self._path("registry", version)}
        self.version, self.years = version, kept
        for path in self._made.intersection(replaced):
            remove_own(self.spark, path)
            self._made.remove(path)

    def facts(self) -> DataFrame:
        return self._read("facts", FACT_SCHEMA, self.years).select(*FACT_COLUMNS)


def fact_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row (added, changed, removed): how many facts are new, have another value, or are gone."""
    key = ["site_code", "service", "year", "month"]
    both = before.select(*key, F.col("value").alias("old")).join(after.select(*key, F.col("value").alias("new")), key, "full")
    apart = F.abs(F.col("new") - F.col("old")) > tolerance * F.greatest(F.abs("new"), F.abs("old"))
    return both.agg(F.count_if(F.col("old").isNull()), F.count_if(apart), F.count_if(F.col("new").isNull()))


def merge_by_year_received(spark: SparkSession, matrix: DataFrame, root: str) -> DataFrame:
    """Merge report rows into the table under `root`, one batch per calendar year of arrival, and return the record of the merges.

    The table is opened anew for each batch, as by a job that runs once a year.
    """
    received = F.year("received_at")
    years = sorted(r[0] for r in matrix.select(received).distinct().collect())
    for year in years:
        IncrementalFacts(spark, root).merge(matrix.where(received == year), f"received-{year}")
    done = IncrementalFacts(spark, root).commits()
    columns = ["deliveries", "added", "changed", "removed", "facts", "total"]
    return done.select(F.substring_index("batch", "-", -1).cast("int").alias("received_year"), *columns)


def report_years(matrix: DataFrame) -> list[int]:
    """The report years among the rows: a few dozen at most."""
    rows = matrix.select(year_from_source("source").alias("year")).where("year is not null").distinct()
    return sorted(r["year"] for r in rows.collect())


def merge_monthly_facts_incremental(spark: SparkSession, matrix: DataFrame, cutoff: str, root: str) -> DataFrame:
    """Build the fact table from rows received up to `cutoff`, then upsert the later ones."""
    ts = F.lit(cutoff).cast("timestamp_ntz")
    table = IncrementalFacts(spark, root)
    table.initialize(matrix.where(F.col("received_at") <= ts))
    table.merge(matrix.where(F.col("received_at") > ts))
    return table.facts()

