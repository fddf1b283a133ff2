"""Access-log jobs over a folder holding ``access_feed`` (and ``feed_files`` / ``client_labels`` where noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import access as ops
from feedlens.operators import clients, graph, models, networks, sessions, sketches, traffic, visit_patterns
from feedlens.sources.tables import access_feed, client_labels, load_table


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return access_feed(spark, folder)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return ops.parse_access_log(access_lines(spark, folder))


def timed_requests(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ops.parse_access_time(access_lines(spark, folder), keep)


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder)


def parse_access_time(spark: SparkSession, folder: str) -> DataFrame:
    return timed_requests(spark, folder)


def request_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.request_stats(requests(spark, folder))


def top_ips(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return ops.top_ips(requests(spark, folder), n)


def top_resources(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return ops.top_resources(requests(spark, folder), n)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ops.status_distribution(requests(spark, folder))


def status_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ops.status_class_distribution(requests(spark, folder))


def method_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ops.method_distribution(requests(spark, folder))


def bytes_by_resource(spark: SparkSession, folder: str) -> DataFrame:
    return ops.bytes_by_resource(requests(spark, folder))


def top_error_resources(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return ops.top_error_resources(requests(spark, folder), n)


def resource_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.resource_path_counts(requests(spark, folder))


def resource_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ops.resource_status_matrix(requests(spark, folder))


def ip_request_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ip_request_histogram(requests(spark, folder))


def top_referrer_hosts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return ops.top_referrer_hosts(ops.parse_access_log(access_lines(spark, folder), with_rest=True), n)


def user_agent_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.user_agent_counts(ops.parse_access_log(access_lines(spark, folder), with_rest=True))


def sample_requests_by_status(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return ops.sample_requests_by_status(requests(spark, folder), fraction, seed, access_feed(spark, folder))


def top_ips_per_day(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return ops.top_ips_per_day(timed_requests(spark, folder), n)


def request_stats_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.request_stats_by_day(timed_requests(spark, folder))


def requests_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_per_hour(timed_requests(spark, folder))


def error_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.error_rate_per_minute(timed_requests(spark, folder))


def error_spike_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.error_spike_minutes(timed_requests(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    return traffic.late_arrivals(timed_requests(spark, folder, keep=("ingest_ts",)), threshold_seconds)


def distinct_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.distinct_clients_per_day(timed_requests(spark, folder))


def approx_distinct_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_distinct_clients_per_day(timed_requests(spark, folder))


def new_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.new_clients_per_day(timed_requests(spark, folder))


def client_activity(spark: SparkSession, folder: str) -> DataFrame:
    return clients.client_activity(timed_requests(spark, folder))


def latest_client_labels(spark: SparkSession, folder: str) -> DataFrame:
    return clients.latest_client_labels(client_labels(spark, folder))


def bot_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    return clients.bot_traffic_share(timed_requests(spark, folder), client_labels(spark, folder))


def approx_top_resources(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_resources(requests(spark, folder))


def response_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.response_size_quantiles(requests(spark, folder))


def sessionize_clients(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    return sessions.sessionize_clients(timed_requests(spark, folder), gap_seconds)


def resource_transitions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    return sessions.resource_transitions(timed_requests(spark, folder), gap_seconds)


def resource_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.resource_rank(sessions.resource_transitions(timed_requests(spark, folder)))


def bot_classifier(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ops.parse_access_log(access_lines(spark, folder), with_rest=True)
    return models.bot_classifier(parsed, client_labels(spark, folder))


def client_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return models.client_clusters(ops.parse_access_log(access_lines(spark, folder), with_rest=True), k)


def bot_paths(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return clients.bot_paths(requests(spark, folder), client_labels(spark, folder), n)


def session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_conversion(timed_requests(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    return ops.broken_links(ops.with_event_time(ops.parse_access_log(access_lines(spark, folder), with_rest=True)))


def client_error_bursts(spark: SparkSession, folder: str, span_seconds: int = 600) -> DataFrame:
    return clients.client_error_bursts(timed_requests(spark, folder), span_seconds)


def hourly_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.hourly_traffic_forecast(timed_requests(spark, folder))


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return models.label_agreement(ops.parse_access_log(access_lines(spark, folder), with_rest=True), client_labels(spark, folder))


def busy_networks(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return networks.busy_networks(requests(spark, folder), share)


def blocked_clients_served(spark: SparkSession, folder: str) -> DataFrame:
    return networks.blocked_clients_served(timed_requests(spark, folder), load_table(spark, folder, "block_list"))


def checkout_funnel(
    spark: SparkSession, folder: str, steps: tuple[str, ...] = visit_patterns.CHECKOUT_STEPS, limit_seconds: int = 3600
) -> DataFrame:
    return visit_patterns.checkout_funnel(timed_requests(spark, folder), steps, limit_seconds)


def pages_visited_together(spark: SparkSession, folder: str, share: float = 0.01, min_clients: int = 10) -> DataFrame:
    return visit_patterns.pages_visited_together(timed_requests(spark, folder), share, min_clients)
