"""Ready-to-run jobs: each takes a session and the folder of raw input tables.

``data_dir`` holds one Parquet file per raw input (``nvd_pages.parquet``,
``kev_entries.parquet``, ``epss_scores.parquet``, ``api_requests.parquet``,
``plan_requests.parquet``, ``prediction_requests.parquet``, ``guidance_docs.parquet``).
Every job returns a DataFrame; jobs whose product is a stored table or report also
write it under the session's work folder (see :mod:`vulnlake.plans.lakehouse`). Reports are
persisted before they are written, so that returning them doesn't compute them again.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.ids import normalized_cve_id, valid_cve_id
from vulnlake.operators import analyst, drift, exposure, feeds, gold, history, ml, monitoring, quality, remediation, retrieval, summaries
from vulnlake.plans import archive, catalog, incremental, modeling, refresh
from vulnlake.plans.lakehouse import Lakehouse
from vulnlake.sources.readers import path_exists, stream_input
from vulnlake.sources.schemas import API_REQUESTS_DDL
from vulnlake.sources.writers import write_csv_report, write_json_report
from vulnlake.streaming.epss_latest import run_latest_score_stream
from vulnlake.streaming.rescore import RescoringJob
from vulnlake.streaming.traffic import run_traffic_stream

# Dashboard filter settings of the standard filtered view.
DASHBOARD_LEVELS = ["Critical", "High", "Medium"]
DASHBOARD_VECTORS = ["NETWORK", "Unknown"]
DASHBOARD_VENDOR_PATTERN = "  North|^quar "
DASHBOARD_EXPLOITED_ONLY = False
DASHBOARD_MIN_RISK = 5.5


def lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    return Lakehouse.for_inputs(spark, data_dir)


# ---------------------------------------------------------------------------- feeds and silver


def nvd_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered description record, one row per page element, repeats kept."""
    return feeds.nvd_page_records(lakehouse(spark, data_dir).input("nvd_pages"))


def silver_nvd_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (once) and return the silver description table."""
    return lakehouse(spark, data_dir).silver_nvd()


def silver_kev_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (once) and return the silver known-exploited catalog table."""
    return lakehouse(spark, data_dir).silver_kev()


def silver_epss_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (once) and return the silver exploitation-score table."""
    return lakehouse(spark, data_dir).silver_epss()


def nvd_publication_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vulnerabilities published in the 30 days up to 2025-07-01 UTC and not rejected."""
    return feeds.nvd_publication_window(lakehouse(spark, data_dir).silver_nvd())


def epss_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 highest current exploitation scores."""
    return feeds.epss_top_scores(lakehouse(spark, data_dir).latest_epss())


def cve_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format check of every requested id before lookups and plans."""
    req = lakehouse(spark, data_dir).input("plan_requests")
    return req.select(
        "request_id", "cve_id", valid_cve_id("cve_id").alias("is_valid"),
        normalized_cve_id("cve_id").alias("normalized_id"),
    )


def latest_epss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vulnerability's newest score row."""
    return lakehouse(spark, data_dir).latest_epss()


# ---------------------------------------------------------------------------- gold


def vulnerability_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (once) and return the scored gold fact table."""
    return lakehouse(spark, data_dir).vulnerability_priority()


def vendor_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).vendor_risk_summary()


def monthly_vulnerability_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).monthly_vulnerability_trends()


def cwe_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).cwe_risk_summary()


def undescribed_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploited or scored vulnerabilities that the fact table lacks, since no description arrived."""
    lh = lakehouse(spark, data_dir)
    return gold.undescribed_vulnerabilities(lh.silver_nvd(), lh.silver_kev(), lh.latest_epss())


def vendor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk per real vendor, although the feeds spell one vendor in several ways."""
    lh = lakehouse(spark, data_dir)
    return exposure.vendor_exposure(lh.vulnerability_priority(), lh.silver_nvd(), lh.silver_kev())


def exploitation_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vulnerabilities whose exploitation probability rose within a month, each with its largest rise."""
    lh = lakehouse(spark, data_dir)
    return exposure.exploitation_surges(lh.input("epss_scores"), lh.silver_kev())


def vulnerability_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each later version of a vulnerability's description changed."""
    return exposure.vulnerability_revisions(lakehouse(spark, data_dir).input("nvd_pages"))


def urgent_plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urgent vulnerabilities and who has asked for their remediation plans, if anyone."""
    lh = lakehouse(spark, data_dir)
    return exposure.urgent_plan_coverage(lh.mart_vulnerability_priority(), lh.input("plan_requests"), _request_log(spark, data_dir))


def priority_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each vulnerability's priority level changed over time."""
    lh = lakehouse(spark, data_dir)
    return history.priority_history(lh.silver_nvd(), lh.silver_epss(), lh.input("kev_entries"))


def priority_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vulnerabilities of each level became known as exploited in the month that followed."""
    lh = lakehouse(spark, data_dir)
    return history.priority_backtest(lh.silver_nvd(), lh.silver_epss(), lh.input("kev_entries"))


def approx_vendor_cve_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct CVE counts per vendor."""
    return summaries.approx_vendor_cve_counts(lakehouse(spark, data_dir).vulnerability_priority())


# ---------------------------------------------------------------------------- staging and marts


def stg_vulnerability_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).stg_vulnerability_priority()


def stg_vendor_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).stg_vendor_risk_summary()


def stg_monthly_vulnerability_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).stg_monthly_vulnerability_trends()


def stg_cwe_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).stg_cwe_risk_summary()


def mart_vulnerability_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).mart_vulnerability_priority()


def mart_vendor_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).mart_vendor_risk_summary()


def mart_monthly_vulnerability_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).mart_monthly_vulnerability_trends()


def mart_cwe_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse(spark, data_dir).mart_cwe_risk_summary()


# ---------------------------------------------------------------------------- analyst queries


def top_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vulnerabilities to fix first."""
    return analyst.top_vulnerabilities(lakehouse(spark, data_dir).mart_vulnerability_priority())


def lookup_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive lookup of every requested id in the presentation table."""
    lh = lakehouse(spark, data_dir)
    return analyst.lookup_vulnerabilities(lh.input("plan_requests"), lh.mart_vulnerability_priority())


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.top_vendors(lakehouse(spark, data_dir).mart_vendor_risk_summary())


def top_cwes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.top_cwes(lakehouse(spark, data_dir).mart_cwe_risk_summary())


def monthly_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.monthly_trend_series(lakehouse(spark, data_dir).mart_monthly_vulnerability_trends())


def fill_unknown_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.fill_unknown_dimensions(lakehouse(spark, data_dir).vulnerability_priority())


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.facet_values(fill_unknown_dimensions(spark, data_dir))


def filter_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard filtered dashboard view."""
    return analyst.filter_vulnerabilities(
        fill_unknown_dimensions(spark, data_dir),
        levels=DASHBOARD_LEVELS,
        vectors=DASHBOARD_VECTORS,
        vendor_pattern=DASHBOARD_VENDOR_PATTERN,
        exploited_only=DASHBOARD_EXPLOITED_ONLY,
        min_risk=DASHBOARD_MIN_RISK,
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.executive_kpis(filter_vulnerabilities(spark, data_dir))


def priority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.priority_distribution(fill_unknown_dimensions(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.severity_distribution(filter_vulnerabilities(spark, data_dir))


def vendor_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.vendor_product_ranking(lakehouse(spark, data_dir).vendor_risk_summary())


def cwe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.cwe_ranking(lakehouse(spark, data_dir).cwe_risk_summary())


def top_priority_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 highest-risk rows of the filtered view, also written as a CSV report."""
    lh = lakehouse(spark, data_dir)
    table = analyst.top_priority_table(filter_vulnerabilities(spark, data_dir), lh.vulnerability_priority()).persist()
    write_csv_report(table, lh.report_path("top_priority_table"))
    return table


def inspection_top_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyst.inspection_top_priorities(lakehouse(spark, data_dir).vulnerability_priority())



# ---------------------------------------------------------------------------- quality, publishing, refresh


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-check report over the gold tables, also written as CSV."""
    return refresh.gold_quality_report(lakehouse(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status totals of the quality report and the pass/stop verdict.

    A stop is also signalled by a warning, which leaves the totals to the caller. Use
    :func:`vulnlake.plans.refresh.enforce_quality_gate` to turn it into an error.
    """
    gate = quality.quality_gate(gold_quality_report(spark, data_dir))
    if not gate.first()["passed"]:
        warnings.warn("the quality gate stops the refresh", RuntimeWarning, stacklevel=2)
    return gate


def publish_analytics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw views, staging views and mart tables; one row per published name."""
    return catalog.publish_analytics_tables(lakehouse(spark, data_dir))


def constraint_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 declared column tests over the published raw tables and marts."""
    return quality.constraint_tests(catalog.published_tables(lakehouse(spark, data_dir)))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existence, rows and columns of the silver and gold tables, as stored for the present inputs.

    Nothing is built: a table that no job has written yet is reported as not found.
    """
    lh = lakehouse(spark, data_dir)
    names = [*refresh.SILVER_STEPS, *refresh.GOLD_STEPS]
    return quality.profile_tables(spark, {
        name: spark.read.parquet(lh.table_path(name)) if lh.is_built(name) else None for name in names})


def risk_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole refresh from raw feeds to marts; one row per table written."""
    return refresh.RefreshRun(lakehouse(spark, data_dir)).run()


# ---------------------------------------------------------------------------- access log


def _request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log; a service that has written none yet has an empty one."""
    if not path_exists(spark, f"{data_dir.rstrip('/')}/api_requests.parquet"):
        return spark.createDataFrame([], API_REQUESTS_DDL)
    return lakehouse(spark, data_dir).input("api_requests")


def endpoint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-endpoint health, busiest first; also written as CSV."""
    lh = lakehouse(spark, data_dir)
    out = monitoring.endpoint_summary(_request_log(spark, data_dir)).orderBy(F.desc("request_count"), "path").persist()
    write_csv_report(out, lh.report_path("api_endpoint_summary"), single_file=False)
    return out


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row service health summary; also written as JSON."""
    lh = lakehouse(spark, data_dir)
    out = monitoring.monitoring_summary(_request_log(spark, data_dir)).persist()
    write_json_report(out, lh.report_path("api_monitoring_summary"))
    return out


def requests_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.requests_by_path(_request_log(spark, data_dir)).orderBy(F.desc("requests"), "path")


def requests_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.requests_by_status(_request_log(spark, data_dir))


def request_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.request_traffic_windows(_request_log(spark, data_dir))


def request_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest counts of the access log; rows with unusable times go to a quarantine folder."""
    lh = lakehouse(spark, data_dir)
    log = _request_log(spark, data_dir)
    monitoring.unusable_log_rows(log).write.mode("overwrite").parquet(lh.path("quarantine", "api_requests"))
    return monitoring.request_log_checks(log)


def approx_endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_endpoint_latency(_request_log(spark, data_dir))


# ---------------------------------------------------------------------------- guidance and remediation


def guidance_tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored term-weight index over the remediation guides."""
    return lakehouse(spark, data_dir).guidance_index()


def retrieval_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guidance search text of every prioritised vulnerability."""
    return retrieval.retrieval_query(lakehouse(spark, data_dir).mart_vulnerability_priority())


def retrieve_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar guides per distinct search text."""
    lh = lakehouse(spark, data_dir)
    queries = retrieval.retrieval_query(lh.mart_vulnerability_priority())
    return retrieval.retrieve(queries, lh.guidance_index(), lh.guidance_docs())


def _source_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = lakehouse(spark, data_dir)
    return remediation.contextual_source_arrays(lh.mart_vulnerability_priority(), lh.guidance_index(),
                                                lh.guidance_docs())


def contextual_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three fitting guides per vulnerability, with a fallback search."""
    return remediation.contextual_sources(_source_arrays(spark, data_dir))


def response_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    return remediation.urgency_table(lakehouse(spark, data_dir).mart_vulnerability_priority())


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return remediation.recommended_actions(lakehouse(spark, data_dir).mart_vulnerability_priority())


def priority_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return remediation.priority_reasons(lakehouse(spark, data_dir).mart_vulnerability_priority())


def remediation_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One remediation plan per plan request, stored for reuse."""
    lh = lakehouse(spark, data_dir)
    return lh.stored("remediation_plans", lambda: remediation.remediation_plans(
        lh.input("plan_requests"), lh.mart_vulnerability_priority(), lh.guidance_index(), lh.guidance_docs()))


def remediation_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plans flattened for tabular use: arrays as counts and texts joined by newlines."""
    plans = remediation_plans(spark, data_dir)
    return plans.select(
        "request_id", "cve_id", "found", "priority_level", "risk_score", "urgency", "recommended_sla",
        F.array_join("why_this_priority", "\n").alias("why_this_priority"),
        F.array_join("recommended_actions", "\n").alias("recommended_actions"),
        F.array_join(F.transform("retrieved_sources", lambda s: s["file_name"]), "\n").alias("retrieved_sources"),
        "safety_note", "message",
    )


def plan_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markdown documents of the plans, stored as JSON Lines with one document per line."""
    target = lakehouse(spark, data_dir).path("plans", "markdown")
    docs = remediation.plan_markdown(remediation_plans(spark, data_dir))
    docs.write.mode("overwrite").option("ignoreNullFields", False).json(target)
    return spark.read.schema(docs.schema).json(target)


def evaluate_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness checks of every plan, also written as CSV."""
    lh = lakehouse(spark, data_dir)
    out = remediation.evaluate_plans(remediation_plans(spark, data_dir)).persist()
    write_csv_report(out, lh.report_path("plan_evaluation"), single_file=False)
    return out


def plan_evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass counts and rate of the plan evaluation, also written as JSON."""
    lh = lakehouse(spark, data_dir)
    out = remediation.plan_evaluation_summary(remediation.evaluate_plans(remediation_plans(spark, data_dir))).persist()
    write_json_report(out, lh.report_path("plan_evaluation_summary"))
    return out


def bulk_remediation_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan every prioritised vulnerability in one job; full plans are stored by urgency."""
    lh = lakehouse(spark, data_dir)
    plans = remediation.bulk_plans(lh.mart_vulnerability_priority(), lh.guidance_index(), lh.guidance_docs())
    target = lh.path("plans", "bulk")
    plans.write.mode("overwrite").options(ignoreNullFields=False, compression="gzip").partitionBy("urgency").json(target)
    stored = spark.read.schema(plans.schema).json(target)
    return remediation.bulk_plan_summary(stored)


# ---------------------------------------------------------------------------- priority classifier


def _models(spark: SparkSession, data_dir: str) -> modeling.PriorityModelStore:
    return modeling.PriorityModelStore(lakehouse(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples of the classifier."""
    return _models(spark, data_dir).examples()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 split within each priority level."""
    return _models(spark, data_dir).split()


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed inputs and the one-hot feature vector over the training vocabulary."""
    store = _models(spark, data_dir)
    return ml.encoded_features(store.examples(), store.train_rows())


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.class_weights(_models(spark, data_dir).train_rows())


def train_priority_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (once) and save the forest; one row describing the saved model."""
    return _models(spark, data_dir).summary()


def validate_prediction_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.validate_prediction_inputs(lakehouse(spark, data_dir).input("prediction_requests"))


def predict_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted level and class probabilities for every valid prediction request."""
    model = _models(spark, data_dir).load()
    valid = validate_prediction_inputs(spark, data_dir).where("valid")
    return ml.predict(model, valid).select("request_id", "predicted_level", "probabilities")


def _formula_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.formula_predictions(training_set(spark, data_dir))


def prediction_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each classifier input of the prediction requests has moved away from the training data."""
    return drift.input_drift(training_set(spark, data_dir), validate_prediction_inputs(spark, data_dir).where("valid"))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics of the formula stand-in predictions over the labelled examples."""
    return ml.model_metrics(_formula_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.classification_report(_formula_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.confusion_matrix(_formula_predictions(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each encoded feature in the trained forest."""
    return _models(spark, data_dir).feature_importance()


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each encoded feature moves the trained forest's probabilities, over all vulnerabilities."""
    return _models(spark, data_dir).shap_importance()


def priority_model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloaded model against the predictions made before saving, on the test split."""
    return _models(spark, data_dir).reload_check()


# ---------------------------------------------------------------------------- incremental upkeep


def nvd_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver description table kept current by merging daily page increments."""
    return incremental.nvd_incremental_upsert(lakehouse(spark, data_dir)).select("cve_id", "last_modified_datetime")


def epss_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver score table kept current by merging daily score downloads."""
    return incremental.epss_incremental_merge(lakehouse(spark, data_dir)).select(
        "cve_id", "epss_date", "epss_score", "epss_percentile"
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rejected or flagged raw records by feed and reason; rejects are set aside."""
    return archive.feed_quarantine(lakehouse(spark, data_dir))


def feed_snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated raw snapshots per feed, with the latest one kept as the current copy."""
    return archive.feed_snapshot_archive(lakehouse(spark, data_dir))


# ---------------------------------------------------------------------------- streams


def request_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and mean latency per five minutes, brought up to date with the log files that have arrived."""
    state = lakehouse(spark, data_dir).path("streams", "traffic")
    windows = run_traffic_stream(stream_input(spark, data_dir, "api_requests"), f"{state}/checkpoint", f"{state}/windows")
    return windows.drop("is_final")


def epss_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vulnerability's newest score, brought up to date with the score files that have arrived."""
    state = lakehouse(spark, data_dir).path("streams", "latest_scores")
    return run_latest_score_stream(stream_input(spark, data_dir, "epss_scores"), f"{state}/checkpoint", f"{state}/current")


def priority_rescore_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores and levels, brought up to date with the score and catalog files that have arrived."""
    lh = lakehouse(spark, data_dir)
    job = RescoringJob(spark, lh.silver_nvd(), lh.path("streams", "rescoring"))
    job.load_descriptions()
    job.run_scores(stream_input(spark, data_dir, "epss_scores"))
    job.run_catalog(stream_input(spark, data_dir, "kev_entries"))
    return job.result()
