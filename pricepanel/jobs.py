"""Runnable jobs: each takes a session and the folder holding the input
tables (``raw_prices``, ``city_seed``, ``price_reports``, ``price_updates``
as ``<name>.parquet``) and returns a DataFrame.

Models that the marts build on are written once as tables under the shared
work folder (see :mod:`pricepanel.session`) and read back, so downstream
queries start from stored data instead of recomputing the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import checks
from pricepanel.plans import (
    coverage,
    dashboard,
    extraction,
    ingest,
    insights,
    marts,
    matching,
    publish,
    quality,
    revisions,
    series,
    staging,
    star,
)
from pricepanel.schemas import REPORT_GRID
from pricepanel.session import TABLE_COMPRESSION, new_work_dir
from pricepanel.sources import raw_store
from pricepanel.sources import reports as report_list
from pricepanel.sources.tables import read_city_seed, read_price_reports, read_raw_prices


# ---------------------------------------------------------------- helpers


def _write_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh work folder and read it back."""
    path = f"{new_work_dir(spark, name)}/{name}"
    df.write.mode("overwrite").option("compression", TABLE_COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_prices(read_raw_prices(spark, folder))


def _seed(spark: SparkSession, folder: str) -> DataFrame:
    return read_city_seed(spark, folder)


class _Models:
    """Lazily built models of one input folder, written as tables on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = _write_read(self.spark, build(), name)
        return self._cache[name]

    @property
    def seed(self) -> DataFrame:
        return _seed(self.spark, self.folder)

    @property
    def staged(self) -> DataFrame:
        return _staged(self.spark, self.folder)

    @property
    def city(self) -> DataFrame:
        return self._get("city", lambda: star.city_dimension(self.staged, self.seed))

    @property
    def fact(self) -> DataFrame:
        """The daily fact, stored: for queries that scan it several times."""
        return self._get("prices_daily", lambda: star.daily_fact(self.staged, self.seed))

    def fact_once(self) -> DataFrame:
        """The fact for a single pass: the stored one if built, else its plan."""
        if "prices_daily" in self._cache:
            return self._cache["prices_daily"]
        return star.daily_fact(self.staged, self.seed)

    @property
    def monthly(self) -> DataFrame:
        return self._get("monthly_prices", lambda: marts.monthly_prices(self.fact_once()))

    @property
    def inflation(self) -> DataFrame:
        return self._get("inflation", lambda: marts.inflation_from_monthly(self.monthly))

    @property
    def city_months(self) -> DataFrame:
        return self._get(
            "non_metro_city_months", lambda: marts.non_metro_city_months(self.fact_once(), self.city)
        )

    @property
    def dispersion(self) -> DataFrame:
        def build():
            if "non_metro_city_months" in self._cache:
                return marts.dispersion_from_city_months(self._cache["non_metro_city_months"])
            return marts.dispersion_mart(self.fact_once(), self.city)

        return self._get("dispersion", build)

    @property
    def gap(self) -> DataFrame:
        return self._get(
            "channel_gap", lambda: marts.gap_from_pivot(marts.pivot_channels(self.monthly))
        )


def models(spark: SparkSession, folder: str) -> _Models:
    """The models of the tables in ``folder``, built and stored on demand."""
    return _Models(spark, folder)


# ---------------------------------------------------------------- staging


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalize_names(read_raw_prices(spark, folder))


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_prices(spark, folder)


def flag_metro(spark: SparkSession, folder: str) -> DataFrame:
    return staging.flag_metro(read_raw_prices(spark, folder))


def filter_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return staging.filter_price_range(read_raw_prices(spark, folder))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    named = staging.normalize_names(read_raw_prices(spark, folder))
    return staging.surrogate_keys(named).select(
        "estado_raw", "ciudad_raw", "fecha", "canal", "price_id", "city_id"
    )


def stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)


# ---------------------------------------------------------------- star


def city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return star.city_dimension(_staged(spark, folder), _seed(spark, folder))


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return star.calendar_attributes(_staged(spark, folder)).select(
        "price_id", "fecha", "trimestre", "dia_semana"
    )


def daily_fact(spark: SparkSession, folder: str) -> DataFrame:
    return star.daily_fact(_staged(spark, folder), _seed(spark, folder))


# ---------------------------------------------------------------- marts


def monthly_prices(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_prices(daily_fact(spark, folder))


def flag_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return marts.flag_price_changes(monthly_prices(spark, folder))


def first_price_change(spark: SparkSession, folder: str) -> DataFrame:
    return marts.first_price_change(flag_price_changes(spark, folder))


def trim_warmup(spark: SparkSession, folder: str) -> DataFrame:
    return marts.trim_warmup(monthly_prices(spark, folder))


def lagged_prices(spark: SparkSession, folder: str) -> DataFrame:
    return marts.lagged_prices(trim_warmup(spark, folder))


def trailing_mean_12m(spark: SparkSession, folder: str) -> DataFrame:
    return marts.trailing_mean(trim_warmup(spark, folder))


def inflation_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The inflation mart, written as table ``inflation`` and read back."""
    return _write_read(spark, marts.inflation_mart(daily_fact(spark, folder)), "inflation")


def non_metro_city_months(spark: SparkSession, folder: str) -> DataFrame:
    staged, seed = _staged(spark, folder), _seed(spark, folder)
    return marts.non_metro_from_enriched(star.enriched_prices(staged, seed))


def extreme_cities(spark: SparkSession, folder: str) -> DataFrame:
    return marts.extreme_cities(non_metro_city_months(spark, folder))


def dispersion_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The dispersion mart, written as table ``dispersion`` and read back."""
    out = marts.dispersion_from_city_months(non_metro_city_months(spark, folder))
    return _write_read(spark, out, "dispersion")


def pivot_channels(spark: SparkSession, folder: str) -> DataFrame:
    return marts.pivot_channels(monthly_prices(spark, folder))


def channel_gap_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The channel-gap mart, written as table ``channel_gap`` and read back."""
    return _write_read(spark, marts.channel_gap_mart(daily_fact(spark, folder)), "channel_gap")


# ---------------------------------------------------------------- queries


def national_monthly_price(spark: SparkSession, folder: str) -> DataFrame:
    return insights.national_monthly_price(models(spark, folder).inflation)


def latest_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return insights.latest_kpis(models(spark, folder).inflation)


def municipality_prices(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return insights.municipality_prices(m.inflation, m.city)


def smoothed_national_yoy(spark: SparkSession, folder: str, canal: str = insights.DEFAULT_CHANNEL) -> DataFrame:
    return insights.smoothed_national_yoy(models(spark, folder).inflation, canal)


def peak_inflation(spark: SparkSession, folder: str, canal: str = insights.DEFAULT_CHANNEL, k: int = 10) -> DataFrame:
    return insights.peak_inflation(models(spark, folder).inflation, canal, k)


def city_list(spark: SparkSession, folder: str) -> DataFrame:
    return insights.city_list(models(spark, folder).inflation)


def city_trends(
    spark: SparkSession,
    folder: str,
    cities: Sequence[str] | None = None,
    canal: str = insights.DEFAULT_CHANNEL,
) -> DataFrame:
    return insights.city_trends(models(spark, folder).inflation, cities, canal)


def city_ranking(spark: SparkSession, folder: str, canal: str = insights.DEFAULT_CHANNEL) -> DataFrame:
    return insights.city_ranking(models(spark, folder).inflation, canal)


def dearest_cities_with_inflation(
    spark: SparkSession, folder: str, canal: str = insights.DEFAULT_CHANNEL, k: int = 10
) -> DataFrame:
    return insights.dearest_cities_with_inflation(models(spark, folder).inflation, canal, k)


def most_expensive_cities(
    spark: SparkSession, folder: str, canal: str = insights.DEFAULT_CHANNEL, k: int = 10
) -> DataFrame:
    return insights.most_expensive_cities(models(spark, folder).inflation, canal, k)


def channel_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.channel_trend(models(spark, folder).gap)


def gap_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return insights.gap_over_time(models(spark, folder).gap)


def latest_gap_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return insights.latest_gap_by_city(models(spark, folder).gap)


def city_history(
    spark: SparkSession,
    folder: str,
    city: str | None = None,
    month: date | None = None,
    n: int | None = None,
) -> DataFrame:
    m = models(spark, folder)
    # The fact's plan, so a city or month filter reaches the raw scan.
    inflation = m.inflation if city is None else None
    return insights.city_history(m.fact_once(), city, month, n, inflation=inflation)


def regional_monthly_price(spark: SparkSession, folder: str) -> DataFrame:
    return insights.regional_monthly_price(non_metro_city_months(spark, folder))


def price_change_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return insights.price_change_calendar(monthly_prices(spark, folder))


def approx_city_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_city_price_quantiles(models(spark, folder).city_months)


def approx_distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_distinct_cities(models(spark, folder).fact_once())


def national_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return series.national_price_index(marts.inflation_mart(daily_fact(spark, folder)))


def suspect_prices(spark: SparkSession, folder: str, factor: float = series.SUSPECT_FACTOR) -> DataFrame:
    return series.suspect_prices(_staged(spark, folder), factor)


def price_on_date(spark: SparkSession, folder: str) -> DataFrame:
    return series.price_on_date(daily_fact(spark, folder))


def price_summary_levels(spark: SparkSession, folder: str) -> DataFrame:
    return series.price_summary_levels(monthly_prices(spark, folder))


def distinct_cities_any_period(
    spark: SparkSession,
    folder: str,
    periods: Sequence[tuple[date, date]] | None = None,
    summaries: str | None = None,
) -> DataFrame:
    """Add the months that the summaries kept in the folder ``summaries`` lack
    (default: a new one), and answer every period from them."""
    root = summaries or f"{new_work_dir(spark, 'coverage')}/months"
    coverage.update_summaries(spark, _staged(spark, folder), root)
    return coverage.cities_by_period(coverage.read_summaries(spark, root), periods)


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(city_dimension(spark, folder), "ciudad_canonical")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(_staged(spark, folder), "price_id")


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique_combination(_seed(spark, folder), ["estado_raw", "ciudad_raw"])


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_accepted_values(_staged(spark, folder), "canal", quality.CHANNELS)


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return checks.check_relationship(m.fact_once(), "city_id", m.city, "city_id")


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_between(read_raw_prices(spark, folder), "precio_kg", 1.0, 100.0)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    m = models(spark, folder)
    return quality.quality_report(
        {
            "seed": m.seed,
            "staging": m.staged,
            "city": m.city,
            "prices_daily": m.fact,
            "inflation": m.inflation,
            "dispersion": m.dispersion,
            "channel_gap": m.gap,
        }
    )


def unmatched_cities(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_cities(_staged(spark, folder), _seed(spark, folder))


def suggest_city_matches(spark: SparkSession, folder: str, k: int = matching.SUGGESTIONS) -> DataFrame:
    return matching.suggest_city_matches(unmatched_cities(spark, folder), _seed(spark, folder), k)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.series_gaps(monthly_prices(spark, folder))


# ---------------------------------------------------------------- reports


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_price_reports(spark, folder)


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    reports = _reports(spark, folder)
    return extraction.gather_by_report(extraction.extract_html_tables(reports, extraction.REPORT_META), reports)


def _body_steps(spark: SparkSession, folder: str, upto: str) -> DataFrame:
    steps = [
        ("pick_largest_table", extraction.pick_largest_table),
        ("promote_header", extraction.promote_header),
        ("drop_note_rows", extraction.drop_note_rows),
        ("fill_down_states", extraction.fill_down_states),
        ("label_state_runs", extraction.label_state_runs),
        ("drop_subtotals", extraction.drop_subtotals),
    ]
    df = _grid(spark, folder)
    for name, step in steps:
        df = step(df)
        if name == upto:
            return df
    raise ValueError(upto)


def scan_reports(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.scan_reports(_reports(spark, folder))


def extract_html_tables(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.extract_html_tables(_reports(spark, folder)).select(*REPORT_GRID.fieldNames())


def pick_largest_table(spark: SparkSession, folder: str) -> DataFrame:
    return _body_steps(spark, folder, "pick_largest_table").select(*REPORT_GRID.fieldNames())


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    return _body_steps(spark, folder, "promote_header").select(*extraction.BODY_COLUMNS)


def drop_note_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _body_steps(spark, folder, "drop_note_rows").select(*extraction.BODY_COLUMNS)


def fill_down_states(spark: SparkSession, folder: str) -> DataFrame:
    return _body_steps(spark, folder, "fill_down_states").select(*extraction.BODY_COLUMNS)


def label_state_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _body_steps(spark, folder, "label_state_runs").select(*extraction.BODY_COLUMNS, "run_id")


def drop_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return _body_steps(spark, folder, "drop_subtotals").select(*extraction.BODY_COLUMNS)


def _long(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.unpivot_days(_body_steps(spark, folder, "drop_subtotals"))


def unpivot_days(spark: SparkSession, folder: str) -> DataFrame:
    return _long(spark, folder).select("report_id", "row_idx", "estado", "ciudad", "dia_label", "value")


def resolve_dates(spark: SparkSession, folder: str) -> DataFrame:
    return extraction.resolve_dates(_long(spark, folder)).select(
        "report_id", "row_idx", "estado", "ciudad", "dia_label", "value", "fecha"
    )


def coerce_prices(spark: SparkSession, folder: str) -> DataFrame:
    out = extraction.coerce_prices(extraction.resolve_dates(_long(spark, folder)))
    return out.select("report_id", "row_idx", "estado", "ciudad", "dia_label", "fecha", "precio_kg")


def stamp_provenance(spark: SparkSession, folder: str) -> DataFrame:
    long = extraction.resolve_dates(_long(spark, folder))
    out = extraction.stamp_provenance(extraction.coerce_prices(long))
    return out.select(
        "report_id",
        "row_idx",
        "estado",
        "ciudad",
        "dia_label",
        "fecha",
        "precio_kg",
        "canal",
        "anio",
        "mes",
        "source_url",
        "scraped_at",
    )


def average_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    parsed = extraction.parse_reports(extraction.newest_fetches(_reports(spark, folder)))
    return extraction.raw_rows(parsed)


# ---------------------------------------------------------------- ingest and store


def ingest_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every landed payload into a fresh raw store; returns the rows
    landed by this run read back from the store (rejects are written beside it)."""
    work = new_work_dir(spark, "backfill")
    ingest.ingest_reports(spark, _reports(spark, folder), f"{work}/raw", work)
    return raw_store.scan_raw_prices(spark, f"{work}/raw")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The reject table of a backfill: report_id, source_url and reason for
    every newest fetch that could not be loaded."""
    work = new_work_dir(spark, "backfill")
    _, rejects = ingest.ingest_reports(spark, _reports(spark, folder), f"{work}/raw", work)
    return rejects


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per report address, the rows its newest fetch changed, added or removed
    against the previous fetch."""
    reports = _reports(spark, folder)
    pairs = ingest.revision_pairs(reports)
    fetches = reports.join(pairs.select("report_id"), "report_id", "left_semi")
    parsed = _write_read(spark, extraction.parse_reports(fetches), "revision_fetches")
    return ingest.report_revisions(pairs, parsed)


def price_revision_history(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Take every fetch that the history kept in the folder ``history`` does not
    know into it (default: a new one), and return all versions of every price."""
    work = new_work_dir(spark, "price-history")
    history = history or f"{work}/history"
    revisions.extend_history(spark, _reports(spark, folder), history, f"{work}/run")
    return revisions.read_history(spark, history)


def published_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What merging ``price_updates`` into ``raw_prices`` changes in the inflation mart."""
    updates = read_raw_prices(spark, folder, "price_updates")
    return revisions.published_revisions(read_raw_prices(spark, folder), updates, _seed(spark, folder))


def reconcile_landed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ``raw_prices`` with the newest archived payload of every report."""
    return revisions.reconcile_landed_prices(read_raw_prices(spark, folder), average_duplicates(spark, folder))


def _landed_copy(spark: SparkSession, folder: str, work: str) -> str:
    """Land the given raw table in a store of its own under ``work``."""
    store = f"{work}/raw"
    raw_store.write_raw_partitions(read_raw_prices(spark, folder), store)
    return store


def refresh_reports(
    spark: SparkSession,
    folder: str,
    months: Sequence[tuple[int, int]] | None = None,
    channels: Sequence[str] = ingest.CHANNELS,
) -> DataFrame:
    """Land ``raw_prices``, then refresh the chosen months from the payloads;
    returns the landed table after the run.

    When a chosen report would be rejected the run fails with the report ids
    and leaves the landed table as it was.
    """
    work = new_work_dir(spark, "refresh")
    store = _landed_copy(spark, folder, work)
    ingest.refresh_reports(spark, _reports(spark, folder), store, f"{work}/run", months, channels)
    return raw_store.scan_raw_prices(spark, store)


def report_manifest(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    from_year: int | None = None,
    to_year: int | None = None,
    channels: Sequence[str] = ingest.CHANNELS,
) -> DataFrame:
    """Every monthly report of every known zone that should exist by ``as_of``
    (default: the day of the latest fetch), with the address to fetch it from."""
    known = _reports(spark, folder)
    latest, first = known.agg(F.to_date(F.max("fetched_at")), F.min("anio")).first()
    as_of = as_of or latest or date(1970, 1, 1)
    first_year = from_year or first or as_of.year
    zones = known.select("zona").distinct()
    manifest = report_list.report_manifest(
        spark, report_list.REPORT_PAGE, first_year, to_year or as_of.year, as_of, channels, zones
    )
    return manifest.select("zona", "anio", "mes", "canal", "source_url")


def missing_reports(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.missing_reports(_reports(spark, folder))


def write_raw_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Land ``raw_prices`` in an empty store, write the rows of its latest
    partition again, and read the whole store back."""
    store = f"{new_work_dir(spark, 'raw-store')}/raw"
    raw = read_raw_prices(spark, folder)
    raw_store.write_raw_partitions(raw, store)
    latest = raw.agg(F.max(F.struct("anio", "mes", "canal"))).scalar()
    again = raw.where(F.struct("anio", "mes", "canal") == latest)
    raw_store.write_raw_partitions(again, store)
    return raw_store.scan_raw_prices(spark, store)


def scan_raw_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``raw_prices`` as landed in partition folders."""
    store = _landed_copy(spark, folder, new_work_dir(spark, "raw-store"))
    return raw_store.scan_raw_prices(spark, store)


def upsert_price_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Land ``raw_prices``, merge ``price_updates`` report by report, and return
    the landed table after the merge."""
    work = new_work_dir(spark, "upsert")
    store = _landed_copy(spark, folder, work)
    updates = read_raw_prices(spark, folder, "price_updates")
    raw_store.replace_reports(spark, store, updates, f"{work}/merge")
    return raw_store.scan_raw_prices(spark, store)


# ---------------------------------------------------------------- publishing


def scan_published(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five models (checks not applied) as datasets under one
    folder, scan it, and count each dataset as read back."""
    work = new_work_dir(spark, "published")
    raw, seed = read_raw_prices(spark, folder), _seed(spark, folder)
    publish.build_models(spark, raw, seed, f"{work}/published", f"{work}/scratch")
    return publish.row_counts(publish.scan_published(spark, f"{work}/published"))


def build_dashboard(
    spark: SparkSession, folder: str, published: str | None = None, results: str | None = None
) -> DataFrame:
    """Compute every result of the dashboard from the datasets under ``published``
    and write them below ``results``.

    Without ``published`` the datasets are first written from the input tables,
    checks not applied; without ``results`` they go to a new work folder.
    """
    work = new_work_dir(spark, "dashboard")
    if published is None:
        published = f"{work}/published"
        raw, seed = read_raw_prices(spark, folder), _seed(spark, folder)
        publish.build_models(spark, raw, seed, published, f"{work}/scratch")
    return dashboard.build_dashboard(
        spark, publish.scan_published(spark, published), results or f"{work}/results"
    )


def build_and_publish_models(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Rebuild, check and publish to the folder ``published``, where a blocked
    model leaves its previous dataset (default: a new work folder)."""
    work = new_work_dir(spark, "rebuild")
    raw = read_raw_prices(spark, folder)
    published = published or f"{work}/published"
    return publish.build_and_publish(spark, raw, _seed(spark, folder), published, f"{work}/build")


def scheduled_refresh_and_rebuild(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Merge the newest price batch into the landed table, then rebuild, check
    and publish from it, to the folder ``published`` if one is given."""
    work = new_work_dir(spark, "scheduled")
    store = _landed_copy(spark, folder, work)
    updates = read_raw_prices(spark, folder, "price_updates")
    raw_store.replace_reports(spark, store, updates, f"{work}/merge")
    raw = raw_store.scan_raw_prices(spark, store)
    published = published or f"{work}/published"
    return publish.build_and_publish(spark, raw, _seed(spark, folder), published, f"{work}/build")


def backfill_and_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """From payloads alone: backfill raw rows, then build the models and
    return the inflation mart."""
    work = new_work_dir(spark, "backfill-rebuild")
    ingest.ingest_reports(spark, _reports(spark, folder), f"{work}/raw", work)
    raw = raw_store.scan_raw_prices(spark, f"{work}/raw")
    built = publish.build_models(spark, raw, _seed(spark, folder), f"{work}/build")
    return built["inflation"]
