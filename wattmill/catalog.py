"""Registry of named queries. Each takes a SparkSession and data directory and returns a DataFrame."""

from wattmill.jobs import (
    averaging,
    backfill,
    chain,
    consumer,
    exports,
    producer,
    repair,
    results,
    sweep,
    upsert,
    words,
)
from wattmill.jobs import trials as trial_jobs
from wattmill.models import anomalies, forecast, profiles, runtime
from wattmill.plans import (
    audits,
    averages,
    correlation,
    demand,
    distribution,
    documents,
    estimates,
    meters,
    quality,
    timeline,
    trials,
)
from wattmill.streaming import alerts, deduplicate, landing, latest, monitoring
from wattmill.streaming import averages as live_averages

QUERIES_BY_CATEGORY = {
    "Ingest": (
        producer.csv_publish_messages,
        producer.csv_publish_head,
        producer.csv_load_documents,
        landing.topic_land_stream,
        consumer.topic_land_first_twelve,
        consumer.messages_decode,
        consumer.landed_docs_convert,
        chain.csv_to_results_end_to_end,
    ),
    "Documents": (
        averaging.docs_plug_averages,
        averaging.docs_strict_run,
        averaging.docs_flatten,
        averaging.docs_rejects,
        repair.quarantine_repair,
        documents.docs_record_counts,
        documents.docs_head_averages,
    ),
    "Averages": (
        averages.plug_averages,
        averages.mean_of_plug_means,
        averages.plug_hourly_averages,
        averages.hierarchy_averages,
        averages.all_sources_plug_averages,
        results.plug_single_property_averages,
        results.plug_results_json,
        results.saved_run_export,
        results.result_docs_import,
        results.results_run_comparison,
    ),
    "Table upkeep": (
        exports.readings_deduplicate,
        exports.readings_clean,
        exports.readings_export_sorted_csv,
        upsert.readings_upsert_messages,
        backfill.plug_daily_backfill,
    ),
    "Data quality": (
        quality.delivery_audit,
        quality.source_quality_report,
        quality.house_data_quality,
        timeline.house_outages,
        audits.topic_offset_gaps,
        audits.docs_duplicates,
        meters.plug_meter_reconciliation,
    ),
    "House demand": (
        demand.house_daily_peak,
        demand.house_peak_contribution,
        demand.house_hour_profile,
        demand.house_base_load,
        demand.house_high_load_share,
        demand.top_plugs_per_house,
    ),
    "Plug behaviour": (
        distribution.plug_load_statistics,
        distribution.load_outliers,
        distribution.plug_clipped_load,
        distribution.plug_power_levels,
        timeline.plug_daily_energy,
        timeline.plug_time_weighted_load,
        timeline.plug_reporting_gaps,
        timeline.plug_active_periods,
        timeline.plug_hourly_filled,
        timeline.work_load_pairs,
        correlation.household_plug_correlation,
    ),
    "Estimates": (
        estimates.approx_house_load_percentiles,
        estimates.approx_distinct_counts,
        estimates.approx_chatty_plugs,
        estimates.plug_reading_sample,
    ),
    "Streams": (
        live_averages.stream_plug_averages,
        live_averages.stream_hourly_averages,
        live_averages.stream_house_sliding_load,
        monitoring.stream_house_online_periods,
        monitoring.stream_ingest_health,
        latest.stream_plug_latest,
        deduplicate.stream_deduplicate,
        alerts.stream_load_alerts,
    ),
    "Timed trials": (
        sweep.parallelism_sweep,
        trial_jobs.trial_log_parse,
        trials.trial_log_line,
        trial_jobs.trial_sheet_import,
        trial_jobs.trial_statistics,
        trials.trial_normal_cdf,
        trials.trial_time_curves,
        trials.trial_normal_fit,
        trials.trial_setting_ranking,
        runtime.trial_runtime_model,
    ),
    "Models": (
        forecast.plug_load_forecast,
        profiles.plug_profile_clusters,
        anomalies.plug_day_anomalies,
    ),
    "Text": (words.word_count,),
}

QUERIES = {
    query.__name__: query
    for queries in QUERIES_BY_CATEGORY.values()
    for query in queries
}
