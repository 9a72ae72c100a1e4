"""Report extraction: landed HTML payloads to raw price rows.

Every step handles a table of reports at once. Only the HTML-to-cells step
runs Python (Arrow batches of payloads); the positional steps are windows
keyed by ``report_id`` and ordered by ``row_idx``, all sharing one hash
partitioning, so the grid crosses the network once. A report is bounded in
size (one month of one zone), so no window group can grow with the data.

A bad report never fails the job: it becomes a row with an ``error`` that
later steps pass through, and the ingest jobs split those rows off as
rejects.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricepanel.functions.dates import date_from_parts
from pricepanel.functions.html_tables import extract_tables
from pricepanel.functions.numbers import exact_mean_unbounded, parse_price
from pricepanel.functions.text import NOTE_ROW_PATTERN, strip_blank
from pricepanel.operators.ordered import drop_last_match, fill_down, label_runs
from pricepanel.schemas import PRICE_REPORTS, RAW_COLUMNS, REPORT_GRID
from pricepanel.session import ship_package

# Payloads smaller than this are "no data" pages.
MIN_BYTES = 1000

# Report metadata carried along the extraction so prices can be stamped
# without joining back to the payload table.
REPORT_META = ["anio", "mes", "canal", "source_url", "fetched_at"]

# Payload partitions per core for the HTML parsing step.
PARSE_TASKS_PER_CORE = 2
PAYLOADS_PER_FRAME = 64
# Reports whose rows one task holds and sorts after parsing.
REPORTS_PER_TASK = 500

NO_TABLE = "no table"
NO_HEADER = "no header"
TOO_SMALL = "too small"
NO_ROWS = "no rows"

BODY_COLUMNS = ["report_id", "row_idx", "estado", "ciudad", "labels", "cells", "error"]


def _is_error(df_col: str = "error") -> Column:
    return F.col(df_col).isNotNull()


def scan_reports(reports: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Payload metadata with its size; ``error`` is 'too small' under ``min_bytes``."""
    n = F.octet_length("content").cast("bigint")
    return reports.select(
        "report_id",
        "zona",
        "anio",
        "mes",
        "canal",
        "source_url",
        "fetched_at",
        n.alias("n_bytes"),
        F.when(n < min_bytes, F.lit(TOO_SMALL)).alias("error"),
    )


def _grid_schema(passthrough: Sequence[str], source: StructType) -> StructType:
    extra = [source[c] for c in passthrough]
    return StructType(list(REPORT_GRID.fields) + [StructField(f.name, f.dataType) for f in extra])


def extract_html_tables(
    reports: DataFrame, passthrough: Sequence[str] = (), min_bytes: int | None = None
) -> DataFrame:
    """Every HTML table of every payload as positioned rows of cell texts.

    ``table_idx`` counts tables in document order, ``row_idx`` rows within a
    table, both from 0. A payload without a table gives one row with error
    'no table'; with ``min_bytes``, a smaller payload is not parsed and gives
    one row with error 'too small'. ``passthrough`` columns of the report are
    copied to each row.

    Payloads are spread over tasks by report before parsing, since a file
    of payloads may hold many reports in one row group.
    """
    keep = list(passthrough)
    schema = _grid_schema(keep, reports.schema if keep else PRICE_REPORTS)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A few payloads at a time: their cells as Python objects take far more room.
        parts = (
            batch.iloc[at : at + PAYLOADS_PER_FRAME]
            for batch in batches
            for at in range(0, len(batch), PAYLOADS_PER_FRAME)
        )
        for batch in parts:
            payload, table_idx, row_idx, cells, error = [], [], [], [], []
            for i, content in enumerate(batch["content"]):
                content = bytes(content) if content is not None else b""
                small = min_bytes is not None and len(content) < min_bytes
                found = len(cells)
                for t, table in enumerate([] if small else extract_tables(content)):
                    table_idx += [t] * len(table)
                    row_idx += range(len(table))
                    cells += table
                    error += [None] * len(table)
                if len(cells) == found:
                    table_idx.append(None)
                    row_idx.append(None)
                    cells.append(None)
                    error.append(TOO_SMALL if small else NO_TABLE)
                payload += [i] * (len(cells) - found)
            frame = batch[["report_id", *keep]].iloc[payload].reset_index(drop=True)
            frame["table_idx"] = pd.array(table_idx, "Int32")
            frame["row_idx"] = pd.array(row_idx, "Int32")
            frame["cells"] = pd.Series(cells, dtype=object)
            frame["error"] = pd.Series(error, dtype=object)
            yield frame[schema.fieldNames()]

    # Parsing costs CPU, not bytes: an explicit partition count keeps AQE from
    # coalescing a few megabytes of payloads into one Python task. Deployments
    # size the shuffle partitions by their data, so large inputs get those.
    spark = reports.sparkSession
    ship_package(spark)
    spread = max(
        spark.sparkContext.defaultParallelism * PARSE_TASKS_PER_CORE,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    payloads = reports.select("report_id", "content", *keep).repartition(spread, "report_id")
    return payloads.mapInPandas(parse, schema)


def tasks_for_reports(spark: SparkSession, reports: int) -> int:
    """How many tasks share the rows of so many reports."""
    return max(spark.sparkContext.defaultParallelism, -(-reports // REPORTS_PER_TASK))


def gather_by_report(grid: DataFrame, reports: DataFrame) -> DataFrame:
    """The grid of ``reports`` with each report's rows in one task, a bounded number of reports in each.

    Cell texts take far less room in a shuffle than in memory, so tasks are
    counted by reports and not left to be merged by shuffled bytes.
    """
    return grid.repartition(tasks_for_reports(reports.sparkSession, reports.count()), "report_id")


def pick_largest_table(grid: DataFrame) -> DataFrame:
    """Keep each report's table with the largest rows x widest-row area; a tie
    goes to the lower ``table_idx``. Error rows pass."""
    per_table = Window.partitionBy("report_id", "table_idx")
    per_report = Window.partitionBy("report_id")
    area = F.count(F.lit(1)).over(per_table) * F.max(F.size("cells")).over(per_table)
    scored = grid.withColumn("_area", area)
    best = F.max(F.struct(F.col("_area"), -F.col("table_idx"))).over(per_report)
    chosen = scored.withColumn("_best", best)
    keep = _is_error() | (F.col("table_idx") == -F.col("_best").getField("col2"))
    return chosen.where(keep).drop("_area", "_best")


def _header_match(cells: Column) -> Column:
    first = F.lower(strip_blank(F.get(cells, 0)))
    second = F.lower(strip_blank(F.get(cells, 1)))
    return F.coalesce((first == "estado") & (second == "ciudad"), F.lit(False))


def _after_two(cells: Column) -> Column:
    """The cells after the state and city cells."""
    return F.slice(cells, 3, F.greatest(F.size(cells) - 2, F.lit(0)))


def promote_header(grid: DataFrame) -> DataFrame:
    """Find each report's first ``Estado | Ciudad`` row and keep the rows
    below it: ``estado`` is cell 0, ``ciudad`` cell 1, ``cells`` the rest and
    ``labels`` the header's remaining cells trimmed ('nan' for a NULL cell).
    A report without a header gives one 'no header' error row; a report that
    already failed keeps its error row.

    Body and error rows come out of one filter over the same windows, so the
    grid is computed once.
    """
    extra = [c for c in grid.columns if c not in REPORT_GRID.fieldNames()]
    report = Window.partitionBy("report_id")
    header_idx = F.min(F.when(_header_match(F.col("cells")), F.col("row_idx"))).over(report)
    marked = grid.withColumn("_header_idx", header_idx)
    header_cells = F.first(
        F.when(F.col("row_idx") == F.col("_header_idx"), F.col("cells")), ignorenulls=True
    ).over(report.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_row = F.row_number().over(report.orderBy(F.col("row_idx").asc_nulls_first())) == 1
    marked = marked.withColumns({"_header": header_cells, "_first": first_row})
    failed = F.col("_header_idx").isNull()
    keep = (F.col("row_idx") > F.col("_header_idx")) | (failed & F.col("_first"))
    labels = F.transform(_after_two(F.col("_header")), lambda x: F.coalesce(strip_blank(x), F.lit("nan")))
    ok = ~failed
    return marked.where(keep).select(
        "report_id",
        F.when(ok, F.col("row_idx")).alias("row_idx"),
        F.when(ok, F.get("cells", 0)).alias("estado"),
        F.when(ok, F.get("cells", 1)).alias("ciudad"),
        F.when(ok, labels).alias("labels"),
        F.when(ok, _after_two(F.col("cells"))).alias("cells"),
        F.when(failed, F.coalesce(F.col("error"), F.lit(NO_HEADER))).alias("error"),
        *extra,
    )


def drop_note_rows(body: DataFrame, pattern: str = NOTE_ROW_PATTERN) -> DataFrame:
    """Drop footer, note and national-average rows (matched on the state cell,
    case-sensitive) and rows without a city. A NULL state does not match."""
    note = F.coalesce(F.col("estado").rlike(pattern), F.lit(False))
    return body.where(_is_error() | (~note & F.col("ciudad").isNotNull()))


def fill_down_states(body: DataFrame) -> DataFrame:
    """Blank states take the last state above them in the same report."""
    return fill_down(body, "estado", ["report_id"], "row_idx", where=~_is_error())


def label_state_runs(body: DataFrame) -> DataFrame:
    """``run_id``: consecutive runs of one state within a report, from 1."""
    return label_runs(body, "estado", ["report_id"], "row_idx", where=~_is_error())


def drop_subtotals(labelled: DataFrame) -> DataFrame:
    """Drop, per run, the last row whose city equals its state exactly; earlier
    such rows are real cities named like their state."""
    subtotal = F.coalesce(F.col("ciudad") == F.col("estado"), F.lit(False)) & ~_is_error()
    return drop_last_match(labelled, subtotal, ["report_id", "run_id"], "row_idx").drop("run_id")


def unpivot_days(body: DataFrame, keep_errors: bool = False) -> DataFrame:
    """One row per body row and value position: ``dia_label`` and ``value``.

    Width varies by report, so positions come from the arrays, not from a
    fixed column list. NULL values are kept. Error rows are dropped, or kept
    as one row each with ``keep_errors``.
    """
    extra = [c for c in body.columns if c not in BODY_COLUMNS]
    rows = body if keep_errors else body.where(~_is_error())
    exploded = rows.select(
        "report_id",
        "row_idx",
        "estado",
        "ciudad",
        "cells",
        "error",
        *extra,
        F.posexplode_outer("labels").alias("_pos", "dia_label"),
    ).where(_is_error() | F.col("_pos").isNotNull())
    out = exploded.withColumn("value", F.get("cells", "_pos")).drop("cells", "_pos")
    return out if keep_errors else out.drop("error")


def resolve_dates(long: DataFrame) -> DataFrame:
    """``fecha`` from the first digit run of the label and the report's year and
    month; labels without a day, impossible dates and rows without a city go."""
    day = F.regexp_extract("dia_label", r"([0-9]+)", 1).try_cast("int")
    fecha = date_from_parts(F.col("anio"), F.col("mes"), day)
    kept = F.col("fecha").isNotNull() & F.col("ciudad").isNotNull()
    if "error" in long.columns:
        kept = kept | _is_error()
    return long.withColumn("fecha", fecha).where(kept)


def coerce_prices(long: DataFrame) -> DataFrame:
    """``precio_kg`` from the cell text; anything not a number is NULL, no row dropped."""
    return long.withColumn("precio_kg", parse_price("value"))


def stamp_provenance(long: DataFrame) -> DataFrame:
    """Report channel, year, month and address, and ``scraped_at`` equal to the
    fetch time: taken from the data, never from the clock."""
    return long.withColumn("scraped_at", F.col("fetched_at"))


def average_duplicates(long: DataFrame) -> DataFrame:
    """One raw row per state, city, date and report: exact mean of the non-NULL
    prices (NULL when all are NULL) and the latest scrape time.

    ``report_id`` is kept in the key: it is fixed by the report address, and
    grouping on it reuses the report partitioning instead of a new shuffle.
    Error rows, when the input has an ``error`` column, come out as one row
    per report.
    """
    keys = ["report_id", "estado", "ciudad", "fecha", "canal", "anio", "mes", "source_url"]
    named = F.col("estado").isNotNull() & F.col("ciudad").isNotNull() & F.col("fecha").isNotNull()
    if "error" in long.columns:
        keys.append("error")
        named = named | _is_error()
    return long.where(named).groupBy(*keys).agg(
        exact_mean_unbounded("precio_kg").alias("precio_kg"), F.max("scraped_at").alias("scraped_at")
    )


def report_bodies(reports: DataFrame, min_bytes: int | None = None) -> DataFrame:
    """Extraction up to the subtotal drop, with report metadata carried along
    and the grid partitioned once by report."""
    grid = gather_by_report(extract_html_tables(reports, REPORT_META, min_bytes), reports)
    body = promote_header(pick_largest_table(grid))
    return drop_subtotals(label_state_runs(fill_down_states(drop_note_rows(body))))


def parse_reports(reports: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Raw rows and failures of every payload in one table.

    Rows with ``error`` NULL are raw price rows (with their ``report_id``);
    the others carry one failure per report: 'too small', 'no table' or
    'no header'. Reports that parse but yield no row are found by
    :func:`report_outcomes`. Failures travel through every step beside the
    rows, so each payload is parsed once and the plan never forks.
    """
    body = report_bodies(reports, min_bytes)
    long = stamp_provenance(coerce_prices(resolve_dates(unpivot_days(body, keep_errors=True))))
    return average_duplicates(long).select(
        "report_id",
        "estado",
        "ciudad",
        "fecha",
        "precio_kg",
        "canal",
        "anio",
        "mes",
        "scraped_at",
        "source_url",
        "error",
    )


def report_outcomes(reports: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per payload: ``report_id``, ``source_url`` and ``reason`` (NULL when
    accepted): its failure, or 'no rows' when it parsed to nothing."""
    counts = parsed.groupBy("report_id").agg(
        F.count_if(F.col("error").isNull()).alias("_rows"), F.max("error").alias("_error")
    )
    meta = reports.select("report_id", "source_url")
    joined = meta.join(counts, "report_id", "left")
    reason = F.coalesce(F.col("_error"), F.when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit(NO_ROWS)))
    return joined.select("report_id", "source_url", reason.alias("reason"))


def newest_fetches(reports: DataFrame) -> DataFrame:
    """The newest fetch of each report address (latest ``fetched_at``, then
    larger ``report_id``). Decided on metadata alone; the payloads are
    filtered by a semi-join, so only chosen payloads are parsed."""
    latest = reports.groupBy("source_url").agg(
        F.max(F.struct("fetched_at", "report_id")).getField("report_id").alias("report_id")
    )
    return reports.join(latest.select("report_id"), "report_id", "left_semi")


def raw_rows(parsed: DataFrame) -> DataFrame:
    """The accepted raw price rows of a :func:`parse_reports` result."""
    return parsed.where(F.col("error").isNull()).select(*RAW_COLUMNS)
