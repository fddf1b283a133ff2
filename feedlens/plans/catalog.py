"""Every job by name, for command-line use and tests: ``JOBS[name](spark, folder) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans import access_jobs, incremental, quality_jobs, reports, sales_jobs
from feedlens.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "parse_sales": sales_jobs.parse_sales,
    "sales_by_city": sales_jobs.sales_by_city,
    "sales_by_city_year": sales_jobs.sales_by_city_year,
    "sales_by_product": sales_jobs.sales_by_product,
    "sales_by_city_product": sales_jobs.sales_by_city_product,
    "sales_by_year": sales_jobs.sales_by_year,
    "sales_by_month": sales_jobs.sales_by_month,
    "daily_sales_totals": sales_jobs.daily_sales_totals,
    "city_year_rollup": sales_jobs.city_year_rollup,
    "top_cities_per_year": sales_jobs.top_cities_per_year,
    "city_year_growth": sales_jobs.city_year_growth,
    "city_share_of_sales": sales_jobs.city_share_of_sales,
    "distinct_products_per_city": sales_jobs.distinct_products_per_city,
    "approx_distinct_products_per_city": sales_jobs.approx_distinct_products_per_city,
    "refund_totals_by_city": sales_jobs.refund_totals_by_city,
    "sales_forecast_next_year": sales_jobs.sales_forecast_next_year,
    "price_quantiles_by_city": sales_jobs.price_quantiles_by_city,
    "sales_by_store": sales_jobs.sales_by_store,
    "store_city_mix": sales_jobs.store_city_mix,
    "parse_access_log": access_jobs.parse_access_log,
    "parse_access_time": access_jobs.parse_access_time,
    "request_stats": access_jobs.request_stats,
    "top_ips": access_jobs.top_ips,
    "top_resources": access_jobs.top_resources,
    "status_distribution": access_jobs.status_distribution,
    "status_class_distribution": access_jobs.status_class_distribution,
    "method_distribution": access_jobs.method_distribution,
    "bytes_by_resource": access_jobs.bytes_by_resource,
    "top_error_resources": access_jobs.top_error_resources,
    "resource_path_counts": access_jobs.resource_path_counts,
    "resource_status_matrix": access_jobs.resource_status_matrix,
    "ip_request_histogram": access_jobs.ip_request_histogram,
    "top_referrer_hosts": access_jobs.top_referrer_hosts,
    "user_agent_counts": access_jobs.user_agent_counts,
    "sample_requests_by_status": access_jobs.sample_requests_by_status,
    "top_ips_per_day": access_jobs.top_ips_per_day,
    "sessionize_clients": access_jobs.sessionize_clients,
    "resource_transitions": access_jobs.resource_transitions,
    "resource_rank": access_jobs.resource_rank,
    "session_conversion": access_jobs.session_conversion,
    "bot_classifier": access_jobs.bot_classifier,
    "client_clusters": access_jobs.client_clusters,
    "request_stats_by_day": access_jobs.request_stats_by_day,
    "requests_per_hour": access_jobs.requests_per_hour,
    "error_rate_per_minute": access_jobs.error_rate_per_minute,
    "error_spike_minutes": access_jobs.error_spike_minutes,
    "late_arrivals": access_jobs.late_arrivals,
    "distinct_clients_per_day": access_jobs.distinct_clients_per_day,
    "approx_distinct_clients_per_day": access_jobs.approx_distinct_clients_per_day,
    "new_clients_per_day": access_jobs.new_clients_per_day,
    "client_activity": access_jobs.client_activity,
    "latest_client_labels": access_jobs.latest_client_labels,
    "bot_traffic_share": access_jobs.bot_traffic_share,
    "bot_paths": access_jobs.bot_paths,
    "approx_top_resources": access_jobs.approx_top_resources,
    "response_size_quantiles": access_jobs.response_size_quantiles,
    "broken_links": access_jobs.broken_links,
    "client_error_bursts": access_jobs.client_error_bursts,
    "hourly_traffic_forecast": access_jobs.hourly_traffic_forecast,
    "label_agreement": access_jobs.label_agreement,
    "missed_sales_by_city": quality_jobs.missed_sales_by_city,
    "text_folder_reports": reports.text_folder_reports,
    "sales_line_audit": quality_jobs.sales_line_audit,
    "sales_rejects": quality_jobs.sales_rejects,
    "city_name_variants": quality_jobs.city_name_variants,
    "sales_by_city_folded": quality_jobs.sales_by_city_folded,
    "sales_file_redeliveries": quality_jobs.sales_file_redeliveries,
    "sales_by_city_year_deduplicated": quality_jobs.sales_by_city_year_deduplicated,
    "access_line_audit": quality_jobs.access_line_audit,
    "access_rejects": quality_jobs.access_rejects,
    "access_dedup": quality_jobs.access_dedup,
    "request_stats_deduplicated": quality_jobs.request_stats_deduplicated,
    "host_error_rates": quality_jobs.host_error_rates,
    "edge_server_traffic": quality_jobs.edge_server_traffic,
    "read_text_lines": reports.read_text_lines,
    "city_sales_report": reports.city_sales_report,
    "city_year_sales_report": reports.city_year_sales_report,
    "city_year_totals_export": reports.city_year_totals_export,
    "access_log_report": reports.access_log_report,
    "access_partitioned_export": reports.access_partitioned_export,
    "access_anonymized_export": reports.access_anonymized_export,
    "sales_incremental_ingest": incremental.sales_incremental_ingest,
    "sales_totals_upsert": incremental.sales_totals_upsert,
    "stream_sales_city_totals": stream_jobs.stream_sales_city_totals,
    "stream_sales_city_year_totals": stream_jobs.stream_sales_city_year_totals,
    "stream_sales_rejects": stream_jobs.stream_sales_rejects,
    "stream_request_stats": stream_jobs.stream_request_stats,
    "stream_status_counts": stream_jobs.stream_status_counts,
    "stream_top_resources": stream_jobs.stream_top_resources,
    "stream_access_ingest": stream_jobs.stream_access_ingest,
    "stream_hourly_traffic": stream_jobs.stream_hourly_traffic,
    "stream_error_rate_windows": stream_jobs.stream_error_rate_windows,
    "stream_client_sessions": stream_jobs.stream_client_sessions,
    "sales_by_intended_city": sales_jobs.sales_by_intended_city,
    "sales_level_shifts": sales_jobs.sales_level_shifts,
    "busy_networks": access_jobs.busy_networks,
    "blocked_clients_served": access_jobs.blocked_clients_served,
    "checkout_funnel": access_jobs.checkout_funnel,
    "pages_visited_together": access_jobs.pages_visited_together,
    "access_lookup_store": reports.access_lookup_store,
    "stream_server_outages": stream_jobs.stream_server_outages,
}
