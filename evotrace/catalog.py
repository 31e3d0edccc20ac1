"""Named jobs, for the command line and for tests: name -> job(spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from evotrace.plans import activity as AC
from evotrace.plans import comparison as CO
from evotrace.plans import console_charts as CC
from evotrace.plans import experiments as EX
from evotrace.plans import islands as IS
from evotrace.plans import metric_files as MF
from evotrace.plans import models as MO
from evotrace.plans import populations as PO
from evotrace.plans import quality as QA
from evotrace.plans import sql_functions as SF
from evotrace.plans import throughput as TP
from evotrace.streaming import jobs as ST

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # console-log charts
    "best_fitness_chart": CC.best_fitness_chart,
    "best_fitness_pooled_chart": CC.best_fitness_pooled_chart,
    "energy_pooled_chart": CC.energy_pooled_chart,
    "energy_curve": CC.energy_curve,
    "rotated_logs_best_fitness_curve": CC.rotated_logs_best_fitness_curve,
    "chart_series": CC.chart_series,
    # throughput
    "reproduction_throughput_chart": TP.reproduction_throughput_chart,
    "experiment_throughput": TP.experiment_throughput,
    "node_throughput": TP.node_throughput,
    "scaling_efficiency": TP.scaling_efficiency,
    "approx_throughput_quantiles": TP.approx_throughput_quantiles,
    "throughput_rejects": TP.throughput_rejects,
    # entries and experiments
    "measurement_entries": EX.measurement_entries,
    "console_rejects": EX.console_rejects,
    "rotated_log_entries": EX.rotated_log_entries,
    "metric_samples": EX.metric_samples,
    "experiment_tick_stats": EX.experiment_tick_stats,
    "island_best_fitness_curves": EX.island_best_fitness_curves,
    "energy_fitness_correlation": EX.energy_fitness_correlation,
    "measurement_clock_skew": EX.measurement_clock_skew,
    "long_run_hourly_summary": EX.long_run_hourly_summary,
    "experiment_summary": EX.experiment_summary,
    "time_to_target": EX.time_to_target,
    "search_efficiency": EX.search_efficiency,
    "expected_running_time": EX.expected_running_time,
    "series_rank_test": EX.series_rank_test,
    "running_best_fitness_curve": EX.running_best_fitness_curve,
    "best_fitness_spread": EX.best_fitness_spread,
    "fitness_plateaus": EX.fitness_plateaus,
    "series_comparison": EX.series_comparison,
    "metric_name_catalog": EX.metric_name_catalog,
    "approx_best_fitness_quantiles": EX.approx_best_fitness_quantiles,
    "approx_distinct_islands": EX.approx_distinct_islands,
    # many runs at once
    "experiment_chart_points": CO.experiment_chart_points,
    "best_fitness_band": CO.best_fitness_band,
    "target_profile": CO.target_profile,
    "measurement_totals": CO.measurement_totals,
    "sql_metric_curve": SF.sql_metric_curve,
    # activity of nodes and islands
    "node_activity_sessions": AC.node_activity_sessions,
    "island_lag": AC.island_lag,
    "throughput_shifts": AC.throughput_shifts,
    "error_population_context": AC.error_population_context,
    # metric files
    "metric_readings": MF.metric_readings,
    "metric_rejects": MF.metric_rejects,
    "metric_readings_upsert": MF.metric_readings_upsert,
    "metric_file_seconds": MF.metric_file_seconds,
    "min_fitness_chart": MF.min_fitness_chart,
    "agents_count_panel": MF.agents_count_panel,
    "agents_count_min": MF.agents_count_min,
    "agents_count_max": MF.agents_count_max,
    "agents_count_avg": MF.agents_count_avg,
    "agents_count_total": MF.agents_count_total,
    "empty_populations_chart": MF.empty_populations_chart,
    "agents_count_rejects": MF.agents_count_rejects,
    "population_lifetime_summary": MF.population_lifetime_summary,
    "node_clock_drift": EX.node_clock_drift,
    "population_extinctions": MF.population_extinctions,
    "fitness_agents_alignment": MF.fitness_agents_alignment,
    "final_population_fitness": MF.final_population_fitness,
    "metric_file_coverage": MF.metric_file_coverage,
    "metric_load_check": MF.metric_load_check,
    # island logs
    "migration_flow": IS.migration_flow,
    "population_log_check": IS.population_log_check,
    # population monitor logs
    "population_points": PO.population_points,
    "population_timelines": PO.population_timelines,
    "population_energy_export": PO.population_energy_export,
    "population_metric_maps": PO.population_metric_maps,
    "population_counter_totals": PO.population_counter_totals,
    "population_energy_stats": PO.population_energy_stats,
    "population_minute_activity": PO.population_minute_activity,
    "population_migration_balance": PO.population_migration_balance,
    "timeline_midnight_wraps": PO.timeline_midnight_wraps,
    # quality
    "log_file_inventory": QA.log_file_inventory,
    "log_level_summary": QA.log_level_summary,
    "crash_summary": QA.crash_summary,
    "log_message_catalog": QA.log_message_catalog,
    "late_lines": QA.late_lines,
    "repeated_rows_report": QA.repeated_rows_report,
    # streaming (run over everything available, then read back)
    "entries_stream_ingest": ST.entries_stream_ingest,
    "streaming_best_fitness_curve": ST.streaming_best_fitness_curve,
    "streaming_reproduction_per_minute": ST.streaming_reproduction_per_minute,
    "streaming_low_population_alerts": ST.streaming_low_population_alerts,
    "streaming_experiment_progress": ST.streaming_experiment_progress,
    # models
    "convergence_curve_fit": MO.convergence_curve_fit,
    "experiment_curve_clusters": MO.experiment_curve_clusters,
    "final_fitness_prediction": MO.final_fitness_prediction,
    "extinction_risk_model": MO.extinction_risk_model,
    "anomalous_island_detection": MO.anomalous_island_detection,
}
