"""Named jobs: each reads the report tables from a folder and returns one result DataFrame.

Every job has the signature `(spark, folder)`; `folder` holds the tables as
`<name>.parquet`. The jobs are thin: they read the tables, call the
operators and, where a result must be stored, write it below the session's
shared checkpoint folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.expressions import clean_label
from monthwise.operators import deliveries as dl
from monthwise.operators import efficiency as ef
from monthwise.operators import explore as ex
from monthwise.operators import facts as fx
from monthwise.operators import forecast as fc
from monthwise.operators import history as hs
from monthwise.operators import model_choice as mc
from monthwise.operators import national as nt
from monthwise.operators import pooled_demand as pooled
from monthwise.operators import quality as qa
from monthwise.operators import regional as rg
from monthwise.operators import repaired as rd
from monthwise.operators import workbooks as wb
from monthwise.plans import incremental as inc
from monthwise.plans import reports as rp
from monthwise.streaming import report_stream as rs
from monthwise.session import ship_package
from monthwise.sources import files, tables
from monthwise.sources.tables import keep_result, new_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # Every job reads through here, so Python workers can import the package before any UDF runs.
    ship_package(spark)
    return tables.read_table(spark, folder, name)


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_matrix")


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return fx.build_monthly_facts(_matrix(spark, folder))


def _efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return ef.monthly_efficiency(_facts(spark, folder))


# Deliveries ----------------------------------------------------------------------------------


def latest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Current delivery, number of deliveries and readability of every delivered file."""
    return dl.latest_deliveries(
        read_table(spark, folder, "report_uploads"),
        read_table(spark, folder, "report_cells"),
        _matrix(spark, folder),
    )


def report_year_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Report year of every delivered file, from its file name."""
    return dl.report_year_by_source(read_table(spark, folder, "report_uploads"))


def late_report_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries received more than 90 days after the end of their report year."""
    return dl.late_report_deliveries(read_table(spark, folder, "report_uploads"))


# Monthly facts -------------------------------------------------------------------------------


def build_monthly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly fact table from the CSV route, store it partitioned by year, read it back."""
    out = new_output_dir(spark, "monthly-facts")
    fx.write_monthly_facts(_facts(spark, folder), out)
    return fx.read_monthly_facts(spark, out)


# Efficiency ----------------------------------------------------------------------------------


def monthly_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Consultations per consultant of every facility-month (exact key labels)."""
    return _efficiency(spark, folder)


def monthly_efficiency_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Consultations per consultant, summing every label that mentions each key word."""
    return ef.monthly_efficiency_contains(_facts(spark, folder))


def efficiency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, deviation and variation of monthly efficiency per facility-year."""
    return ef.efficiency_stats(_efficiency(spark, folder))


def efficiency_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Months more than one deviation away from their facility-year mean efficiency."""
    return ef.efficiency_outliers(_efficiency(spark, folder), rule="sigma")


def efficiency_outliers_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Months more than 10% away from their facility-year mean efficiency."""
    return ef.efficiency_outliers(_efficiency(spark, folder), rule="ratio")


def reallocation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Consultants needed each month at the mean efficiency, and the adjustment."""
    return ef.reallocation_monthly(_efficiency(spark, folder))


def reallocation_total(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly consultants against those needed at the mean efficiency."""
    return ef.reallocation_total(_efficiency(spark, folder))


def significant_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose staffing adjustment exceeds one consultant."""
    return ef.significant_adjustments(ef.reallocation_monthly(_efficiency(spark, folder)))


def improvement_potential(spark: SparkSession, folder: str) -> DataFrame:
    """How far each facility-year's mean efficiency lies below its best month."""
    return ef.improvement_potential(_efficiency(spark, folder))


def savings_modelled(spark: SparkSession, folder: str) -> DataFrame:
    """Batch savings model at the best month's efficiency."""
    return ef.savings_modelled(_efficiency(spark, folder))


def savings_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard savings: actual consultants against those needed at the best efficiency."""
    return ef.savings_actual(_efficiency(spark, folder))


def savings_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Savings at the 75th-percentile efficiency against the pooled efficiency."""
    return ef.savings_percentile(_efficiency(spark, folder))


def efficiency_review(spark: SparkSession, folder: str) -> DataFrame:
    """Unusual months and staffing adjustments of every facility-year."""
    return ef.efficiency_review(_efficiency(spark, folder))


# Exploration ---------------------------------------------------------------------------------


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return fx.labelled_matrix_rows(_matrix(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator lines per facility-year in each service category."""
    return ex.category_counts(_labelled(spark, folder))


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each non-empty service category per facility-year."""
    return ex.category_shares(ex.category_counts(_labelled(spark, folder)))


def service_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Declared total, mean, deviation and variation of the key services' first lines."""
    return ex.service_kpis(_labelled(spark, folder))


def peak_trough(spark: SparkSession, folder: str) -> DataFrame:
    """Peak and trough month of each key service per facility-year."""
    return ex.peak_trough(_labelled(spark, folder))


def family_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of each service family."""
    return ex.family_monthly_series(_facts(spark, folder))


def family_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Total, mean and variation of the consultants and consultations families."""
    return ex.family_kpis(ex.family_monthly_series(_facts(spark, folder)))


def demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand series of consultant and consultation indicators."""
    return ex.demand_trend(_facts(spark, folder))


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter, half-year and annual totals computed from the months."""
    return ex.period_totals(_facts(spark, folder))


def seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal index of every month of complete indicator-years."""
    return ex.seasonal_index(_facts(spark, folder))


def season_profile(spark: SparkSession, folder: str) -> DataFrame:
    """High and low season months and amplitude of complete indicator-years."""
    return ex.season_profile(ex.seasonal_index(_facts(spark, folder)))


def multi_year_seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seasonal index of each month over the complete years of a series."""
    return ex.multi_year_seasonal_profile(ex.seasonal_index(_facts(spark, folder)))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, labels and monthly records per facility-year."""
    matrix = _matrix(spark, folder)
    rows = dl.current_matrix_rows(matrix).withColumn("service_clean", clean_label("service"))
    return ex.dataset_overview(rows, fx.build_monthly_facts(matrix))


def describe_month_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of each facility-year-month."""
    return ex.describe_month_columns(_facts(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First five lines of every current CSV report."""
    return ex.preview_rows(dl.current_matrix_rows(_matrix(spark, folder)))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Labels typed differently that differ only in case, spacing or accent encoding."""
    return ex.label_variants(_labelled(spark, folder))


# Quality -------------------------------------------------------------------------------------


def validate_report_format(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns and key services of every current CSV report."""
    return qa.validate_report_format(dl.current_matrix_rows(_matrix(spark, folder)))


def quarantine_unparsable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Store the month cells the monthly build skips, and return the stored table."""
    out = new_output_dir(spark, "quarantine")
    qa.quarantine_unparsable_values(_labelled(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def declared_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared annual totals against the sum of readable months."""
    return qa.declared_total_check(_labelled(spark, folder))


def site_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Months carrying the key services per facility-year."""
    return qa.site_year_coverage(_facts(spark, folder))


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months missing inside each indicator series."""
    return qa.missing_months(_facts(spark, folder))


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Annual totals against the previous complete year."""
    return qa.year_over_year_change(_facts(spark, folder))


def delivery_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly values each re-sent CSV report changed against the delivery it replaced."""
    matrix = _matrix(spark, folder)
    deliveries = matrix.select("source", "delivery_id", "received_at").distinct()
    again = deliveries.groupBy("source").agg(F.count("*").alias("n")).where("n > 1")
    # Only files that were sent again have their values read.
    sent_again = matrix.join(again, "source", "left_semi")
    return qa.delivery_revisions(fx.delivery_month_values(sent_again), deliveries)


# Regions -------------------------------------------------------------------------------------


def _facilities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "facilities")


def regional_monthly_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Consultants, consultations and pooled efficiency per region and month."""
    return rg.regional_monthly_indicators(_efficiency(spark, folder), _facilities(spark, folder))


def site_efficiency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten facilities by pooled efficiency per region and year."""
    return rg.site_efficiency_ranking(_efficiency(spark, folder), _facilities(spark, folder))


def approx_distinct_services_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct indicators per region and year."""
    return rg.approx_distinct_services_by_region(_facts(spark, folder), _facilities(spark, folder))


def approx_efficiency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of monthly efficiency per region and year."""
    return rg.approx_efficiency_quantiles(_efficiency(spark, folder), _facilities(spark, folder))


# Workbooks -----------------------------------------------------------------------------------


def _from_layout(spark: SparkSession, folder: str, name: str, result) -> DataFrame:
    """Store `result(layout)`; the copies of the cells that the layout makes on the way are removed again."""
    work = new_output_dir(spark, "workbook-layout")
    layout = wb.WorkbookLayout(read_table(spark, folder, "report_cells"), read_table(spark, folder, "report_uploads"), work)
    return keep_result(result(layout), name, work)


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return _from_layout(spark, folder, "accepted-workbooks", wb.accepted_rows)


def detect_header_row(spark: SparkSession, folder: str) -> DataFrame:
    """Header row of every current workbook delivery."""
    cells, uploads = read_table(spark, folder, "report_cells"), read_table(spark, folder, "report_uploads")
    sources = wb.current_delivery_cells(cells, uploads).select("source").distinct()
    return wb.detect_header_row(wb.current_workbook_cells(cells, uploads), sources=sources)


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Column names of every current workbook, from its header row."""
    return _from_layout(spark, folder, "workbook-names", lambda layout: layout.names)


def detect_label_column(spark: SparkSession, folder: str) -> DataFrame:
    """Label column of every current workbook."""
    return _from_layout(spark, folder, "workbook-labels", lambda layout: layout.labels)


def key_service_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Key services each workbook's labels mention, and whether the file is valid."""
    return _from_layout(
        spark, folder, "workbook-coverage", lambda layout: wb.key_service_coverage(wb.converted_rows(layout), layout.labels)
    )


def ingest_workbook_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted indicator rows of every current workbook, in the standard column layout."""
    return _accepted(spark, folder).drop("present")


def rejected_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks that ingest refuses, and why, so that facilities can be asked for a better file."""
    uploads = read_table(spark, folder, "report_uploads")
    return _from_layout(spark, folder, "rejected-workbooks", lambda layout: wb.rejected_workbooks(layout, uploads))


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, declared totals and key-service ratio of each accepted workbook."""
    return wb.ingest_summary(_accepted(spark, folder))


def subtotal_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook subtotals that differ from the sum of their months."""
    return wb.subtotal_consistency(_accepted(spark, folder))


def workbook_monthly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts of the workbook route, ward files added up."""
    return wb.workbook_monthly_facts(_accepted(spark, folder))


# Both formats --------------------------------------------------------------------------------


def national_monthly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts of all facilities over both report formats; stored, as every analysis of them reads the table repeatedly."""
    workbooks = wb.workbook_yearly_facts(_accepted(spark, folder))
    national = nt.national_monthly_facts(fx.yearly_facts(_matrix(spark, folder)), workbooks, _facilities(spark, folder))
    return rp.stored_table(national, new_output_dir(spark, "national-facts"))


def activity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which an indicator rose or fell unusually against the same month of earlier years."""
    return nt.activity_alerts(national_monthly_facts(spark, folder))


def district_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly reporting, workload and reach of every health district."""
    return nt.district_scorecard(national_monthly_facts(spark, folder), _facilities(spark, folder))


def staff_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which facilities of a district should hand how many consultant-months to which others."""
    return nt.staff_transfer_plan(nt.staff_balance(national_monthly_facts(spark, folder)))


def repaired_monthly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts with months recovered from quarter totals, and unknown months kept apart from zeros; stored like the national ones."""
    accepted = _from_layout(spark, folder, "workbook-lines", lambda layout: wb.accepted_rows(layout, absent=None))
    repaired = rd.repaired_monthly_facts(rd.report_lines(_matrix(spark, folder), accepted))
    return rp.stored_table(repaired, new_output_dir(spark, "repaired-facts"))


def care_interruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a facility stopped giving a service, and whether care resumed."""
    return rd.care_interruptions(repaired_monthly_facts(spark, folder))


def service_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators that rise and fall together over the year."""
    ranks = rp.stored_table(rd.yearly_ranks(repaired_monthly_facts(spark, folder)), new_output_dir(spark, "yearly-ranks"))
    return rd.service_correlations(ranks)


def staffing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Consultants that each facility needs in the next six months, against those it has."""
    return rd.staffing_forecast(repaired_monthly_facts(spark, folder))


def monthly_fact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly figure as it was known over time."""
    return hs.monthly_fact_history(_matrix(spark, folder))


# Forecasting ---------------------------------------------------------------------------------

_MODEL_COLUMNS = ["site_code", "service", "step", "date", "yhat", "lower", "upper", "status"]


def forecast_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Which forecasting models may run for each indicator series."""
    return fc.forecast_eligibility(_facts(spark, folder))


def regularize_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Every series on a complete monthly grid, gaps filled with its mean."""
    return fc.regularize_monthly(_facts(spark, folder))


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """The six forest predictors of every series."""
    return fc.forecast_features(_facts(spark, folder))


def _single_model(spark: SparkSession, folder: str, model: str) -> DataFrame:
    f = fc.fit_all_series(fc.series_values(_facts(spark, folder)), [model])
    return f.select(*_MODEL_COLUMNS)


def forecast_trend_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month trend-seasonal forecast of every eligible series, with 80% intervals."""
    return _single_model(spark, folder, "trend_seasonal")


def forecast_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month ARIMA(1,1,1) forecast of every long enough series, with 95% intervals."""
    return _single_model(spark, folder, "arima")


def forecast_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month recursive random-forest forecast of every eligible series."""
    return _single_model(spark, folder, "forest")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of the six predictors in every series' forest."""
    return fc.feature_importance(fc.series_values(_facts(spark, folder)))


def forecast_all_series(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every eligible series with the three models and their ensemble; store and return the table."""
    out = new_output_dir(spark, "forecasts")
    return rp.stored_table(fc.all_series_forecasts(_facts(spark, folder)), out)


def _stand_in_ensemble(spark: SparkSession, folder: str, h: int = 7) -> DataFrame:
    return fc.forecast_ensemble_table(fc.stand_in_forecasts(_facts(spark, folder), h))


def forecast_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted ensemble of three simple per-series forecasts (horizon 7)."""
    return _stand_in_ensemble(spark, folder)


def forecast_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble forecasts laid out as report rows dated at month end."""
    return fc.forecast_calendar(_stand_in_ensemble(spark, folder))


def outlook_vs_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's ensemble forecast against each series' historical mean."""
    facts = _facts(spark, folder)
    return fc.outlook_vs_mean(fc.forecast_ensemble_table(fc.stand_in_forecasts(facts, 7)), facts)


def outlook_vs_last(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast at the horizon's last step against each series' last observation."""
    facts = _facts(spark, folder)
    return fc.outlook_vs_last(fc.forecast_ensemble_table(fc.stand_in_forecasts(facts, 7)), facts)


def forecast_accuracy_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAPE of each model and the ensemble over the last six months of every long series."""
    return fc.holdout_accuracy(_facts(spark, folder))


def naive_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAPE of the simple forecasts and their ensemble."""
    train, held = fc.holdout_split(_facts(spark, folder))
    stand_ins = fc.stand_in_forecasts(train, 6)
    return fc.forecast_accuracy(stand_ins.unionByName(fc.ensemble(stand_ins)), held)


def forecast_family_series(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted history and six-month forecast of each service family."""
    return fc.forecast_family_series(ex.family_monthly_series(_facts(spark, folder)))


def forecast_family_series_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of each service family for every horizon from 1 to 12 months."""
    return fc.family_horizons(ex.family_monthly_series(_facts(spark, folder)))


def best_forecast_model(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of all models over past half-years of every series, and the best model for each.

    The six-month forecasts by the chosen models are stored beside the returned table, in `forecasts`.
    """
    out = new_output_dir(spark, "best-forecasts")
    facts = rp.stored_facts(spark, _matrix(spark, folder), f"{out}/monthly")
    accuracy = rp.stored_table(mc.model_accuracy(facts), f"{out}/accuracy")
    rp.stored_table(mc.chosen_forecasts(facts, accuracy), f"{out}/forecasts")
    return accuracy


def pooled_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Next-month forecasts of the latest year by one model trained over all facilities' earlier years."""
    return pooled.pooled_demand(rp.stored_facts(spark, _matrix(spark, folder), new_output_dir(spark, "pooled-monthly")))


def facility_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Years reported, total consultations and deliveries of every registered facility, both routes."""
    facts = _facts(spark, folder).unionByName(wb.workbook_monthly_facts(_accepted(spark, folder)))
    return rg.facility_activity_summary(
        _facilities(spark, folder), facts, read_table(spark, folder, "report_uploads")
    )


# Incremental and streaming upkeep ------------------------------------------------------------

MERGE_CUTOFF = "2021-01-01 00:00:00"


def merge_monthly_facts_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table from deliveries up to a cutoff, store it, then upsert the later deliveries."""
    root = new_output_dir(spark, "incremental-facts")
    return inc.merge_monthly_facts_incremental(spark, _matrix(spark, folder), MERGE_CUTOFF, root)


def fact_table_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one stored fact table going over years of deliveries; what the merge of each year changed."""
    return inc.merge_by_year_received(spark, _matrix(spark, folder), new_output_dir(spark, "fact-table"))


def _matrix_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = _matrix(spark, folder).schema
    return rs.matrix_stream(spark, f"{folder.rstrip('/')}/report_matrix.parquet", schema)


def stream_monthly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the monthly fact table current from a stream of report rows; return it once drained."""
    return rs.stream_monthly_facts(spark, _matrix_stream(spark, folder), new_output_dir(spark, "stream-facts"))


def stream_regional_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Keep regional monthly totals current from a stream of report rows; return them once drained."""
    return rs.stream_regional_totals(
        spark, _matrix_stream(spark, folder), _facilities(spark, folder), new_output_dir(spark, "stream-regional")
    )


# End-to-end runs -----------------------------------------------------------------------------


def export_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five result datasets of a batch analysis and return the manifest of what was written."""
    return rp.export_results(spark, _matrix(spark, folder), new_output_dir(spark, "export"))


def insights_report(spark: SparkSession, folder: str) -> DataFrame:
    """Long table of findings: outlook, potential, savings, variation and measured forecast accuracy."""
    matrix = _matrix(spark, folder)
    facts = rp.stored_facts(spark, matrix, new_output_dir(spark, "insights-monthly"))
    forecasts = rp.stored_table(fc.all_series_forecasts(facts), new_output_dir(spark, "insights-forecasts"))
    accuracy = rp.stored_table(fc.holdout_accuracy(facts), new_output_dir(spark, "insights-accuracy"))
    return rp.insights_report(facts, fx.labelled_matrix_rows(matrix), forecasts, accuracy)


def analyse_activity_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The batch analysis run for every facility and year, with its exports; one summary row per facility-year."""
    return rp.analyse_activity_batch(spark, _matrix(spark, folder), new_output_dir(spark, "batch-analysis"))


def activity_dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's figures for every facility, as one long table."""
    return rp.activity_dashboard_report(spark, _matrix(spark, folder), new_output_dir(spark, "dashboard"))


def export_clean_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Write every accepted workbook as a clean CSV matrix (one folder per year) and read the files back by header.

    The files keep each line's source, facility and row, so facts built from them equal the workbook facts.
    """
    out = new_output_dir(spark, "clean-csv")
    files.write_clean_csv(wb.clean_workbook_table(_accepted(spark, folder)), out)
    return files.scan_matrix_csv(spark, out)
