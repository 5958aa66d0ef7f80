"""The comment archive: raw dumps filed as one current row per comment id.

The archive is a Parquet table divided by month.  Loading dumps parses each line
once, sets bad lines and lines without an id aside, and picks the newest version
of every comment, among the new lines and against the archive.  Only months in
which a row changes are written again, into a folder of that load; a load ends by
storing which load holds each month.  So readers see the old state until the new
one is complete, a stopped load leaves nothing behind that counts, and loading the
same dumps again changes nothing.

Below the archive's folder: ``comments/load=N/month=YYYY-MM``, ``set_aside/load=N``
(lines with their reason) and ``months/load=N`` (where each month's rows are).
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadscope.operators.analyses import utc_date
from threadscope.session import fresh_output_dir
from threadscope.sources import dumps
from threadscope.sources.storage import delete_own, is_complete, list_dirs
from threadscope.sources.tables import COMMENT_SCHEMA

FIELDS = COMMENT_SCHEMA.fieldNames()
# Where a row came from, which settles ties between equally new versions.
SOURCE = ["file_name", "line_no"]
ROW_SCHEMA = StructType(list(COMMENT_SCHEMA.fields)).add("file_name", "string").add("line_no", "long")
# Spark's folder name for rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class LoadReport:
    """What became of the lines of a load: ``kept`` ones are the archive's current
    rows, ``superseded`` ones have a newer version, ``set_aside`` counts the others
    by reason.  Together they are all lines.  ``changed`` rows are new to the archive."""

    lines: int
    kept: int
    superseded: int
    set_aside: dict[str, int]
    changed: int


def _age() -> Column:
    """Orders versions of a comment, the newest first: by ``retrieved_on`` (null is
    oldest), then by the place of the line."""
    return F.struct(F.col("retrieved_on").isNull().alias("unknown"),
                    F.bitwise_not("retrieved_on").alias("newest_first"), *SOURCE)


def newest_versions(candidates: DataFrame) -> DataFrame:
    """One row per id, taken whole from its newest version."""
    best = candidates.groupBy("id").agg(F.min(F.struct(_age().alias("age"), F.struct(*FIELDS, *SOURCE).alias("row"))).alias("best"))
    return best.select("best.row.*")


def _months(spark: SparkSession, archive: str) -> tuple[int, dict[str, int]]:
    """The last complete load and the load that holds each month folder."""
    done = [int(n.split("=")[1]) for n in list_dirs(spark, f"{archive}/months") if is_complete(spark, f"{archive}/months/{n}")]
    if not done:
        return 0, {}
    rows = spark.read.schema("month string, load int").parquet(f"{archive}/months/load={max(done)}").collect()
    return max(done), {r["month"]: r["load"] for r in rows}


def _rows(spark: SparkSession, archive: str, months: dict[str, int]) -> DataFrame:
    schema = StructType(list(ROW_SCHEMA.fields)).add("load", "integer").add("month", "string")
    if not months:
        return spark.createDataFrame([], schema)
    paths = [f"{archive}/comments/load={load}/{month}" for month, load in sorted(months.items())]
    return spark.read.schema(schema).option("basePath", f"{archive}/comments").parquet(*paths)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """``month`` and the comment fields of every current row."""
    return _rows(spark, archive, _months(spark, archive)[1]).select("month", *FIELDS)


def read_set_aside(spark: SparkSession, archive: str) -> DataFrame:
    """``file_name, line_no, line, reason`` of every line without a place in the archive."""
    schema = "file_name string, line_no bigint, line string, reason string"
    last = _months(spark, archive)[0]
    paths = [f"{archive}/set_aside/load={n}" for n in range(1, last + 1)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def load_dumps(spark: SparkSession, lines: DataFrame, archive: str) -> LoadReport:
    """Bring the archive up to date with dump lines (``file_name, line_no, line``)."""
    last, months = _months(spark, archive)
    load = last + 1
    staging = fresh_output_dir(spark, "archive_load")
    typed = dumps.typed_lines(lines)
    status = F.when((F.col("status") == "good") & F.col("id").isNull(), "missing_id").otherwise(F.col("status"))
    good, aside = dumps.store_by_status(typed.withColumn("status", status), f"{staging}/lines")

    stored = _rows(spark, archive, months)
    held = stored.select("id", F.coalesce("month", F.lit(NO_MONTH)).alias("held_month"), _age().alias("held"))
    versions = newest_versions(good).withColumn(
        "month", F.date_format(utc_date("created_utc"), "yyyy-MM"))
    compared = versions.join(held, "id", "left") if months else versions.withColumns(
        {"held_month": F.lit(None).cast("string"), "held": F.lit(None).cast(held.schema["held"].dataType)})
    compared = compared.withColumns({"newer": F.col("held").isNull() | (_age() < F.col("held")),
                                     "older": F.col("held").isNotNull() & (_age() > F.col("held"))})
    seen = Observation()
    (compared.observe(seen, F.count_if(~F.col("older")).alias("kept"), F.count_if("newer").alias("changed"))
     .drop("held", "older").write.parquet(f"{staging}/versions"))
    kept, changed = seen.get["kept"] or 0, seen.get["changed"] or 0
    reasons = {r["reason"]: r["count"] for r in aside.groupBy("reason").count().collect()}
    n_good = good.count()

    known = read_set_aside(spark, archive).select(*SOURCE, "line")
    new_aside = aside.dropDuplicates([*SOURCE, "line"]).join(known, [*SOURCE, "line"], "left_anti")
    new_aside = new_aside.select(*SOURCE, "line", "reason")
    if changed or (reasons and not new_aside.isEmpty()):
        new_aside.write.mode("overwrite").parquet(f"{archive}/set_aside/load={load}")
        if changed:
            new = spark.read.parquet(f"{staging}/versions").filter("newer")
            months = _write_months(spark, stored, new, archive, load, months)
        spark.createDataFrame(sorted(months.items()), "month string, load int").coalesce(1).write.mode(
            "overwrite").parquet(f"{archive}/months/load={load}")
    delete_own(spark, staging)
    return LoadReport(n_good + sum(reasons.values()), kept, n_good - kept, reasons, changed)


def _write_months(spark: SparkSession, stored: DataFrame, new: DataFrame, archive: str, load: int,
                  months: dict[str, int]) -> dict[str, int]:
    """Write all rows of the months that ``new`` rows enter or leave; returns where
    each month is then.  The rows are dealt to files of even size per month."""
    month = F.coalesce("month", F.lit(NO_MONTH))
    touched = new.select(F.explode(F.array_compact(F.array(month, "held_month"))).alias("month")).distinct()
    names = [r["month"] for r in touched.collect()]
    stay = stored.filter(month.isin(names)).join(new.select("id"), "id", "left_anti")
    columns = [*FIELDS, *SOURCE, "month"]
    rows = stay.select(*columns).unionByName(new.select(*columns)) if months else new.select(*columns)
    folder = f"{archive}/comments/load={load}"
    rows.hint("rebalance", F.col("month")).write.mode("overwrite").partitionBy("month").parquet(folder)
    left = {m: n for m, n in months.items() if m.removeprefix("month=") not in names}
    return left | {m: load for m in list_dirs(spark, folder)}


def report_rows(spark: SparkSession, report: LoadReport) -> DataFrame:
    """A load's report as ``(outcome, n_lines)`` rows."""
    counts = asdict(report)
    rows = [("kept", counts["kept"]), ("superseded", counts["superseded"]), *sorted(counts["set_aside"].items())]
    return spark.createDataFrame(rows, "outcome string, n_lines bigint")


def run_build_comment_archive(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """File the dump lines of ``tables_dir`` in the archive and return its rows.

    The load's report is stored as ``report`` below the archive's folder."""
    from threadscope.plans.dump_jobs import lines_of
    archive = archive or fresh_output_dir(spark, "comment_archive")
    report = load_dumps(spark, lines_of(spark, tables_dir), archive)
    report_rows(spark, report).coalesce(1).write.mode("overwrite").parquet(f"{archive}/report")
    return read_archive(spark, archive)
