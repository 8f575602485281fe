"""Every named job of the library, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareflow.live.sessions import global_sessions_stream
from fareflow.plans import (bank, consumer_groups, drift, fares, fleet, forecast, green, publishing, quality, repairs,
                            rides, tolls)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # yellow trip file and the rides topic
    "parquet_scan": rides.parquet_scan,
    "fill_nulls_zero": rides.fill_nulls_zero,
    "ride_projection": rides.ride_projection,
    "timestamp_to_millis": rides.timestamp_to_millis,
    "encode_rides": rides.encode_rides,
    "publish_rides": rides.publish_rides,
    "grouped_trip_count": rides.grouped_trip_count,
    "grouped_amount_sum": rides.grouped_amount_sum,
    "hourly_zone_revenue_from_file": rides.hourly_zone_revenue_from_file,
    "raw_topic_source": rides.raw_topic_source,
    "rides_source": rides.rides_source,
    "millis_to_timestamp": rides.millis_to_timestamp,
    "decode_rides_strict": rides.decode_rides_strict,
    "ingest_rides": rides.ingest_rides,
    "ingest_rides_rejects": rides.ingest_rides_rejects,
    "hourly_zone_revenue": rides.hourly_zone_revenue,
    "replay_hourly_revenue": rides.replay_hourly_revenue,
    "read_from_latest": rides.read_from_latest,
    "read_from_earliest": rides.read_from_earliest,
    # green trip file and the green-trips topic
    "green_trip_projection": green.green_trip_projection,
    "encode_green_trips": green.encode_green_trips,
    "publish_green_trips": green.publish_green_trips,
    "format_timestamp": green.format_timestamp,
    "five_minute_zone_revenue_from_file": green.five_minute_zone_revenue_from_file,
    "green_trips_backfill": green.green_trips_backfill,
    "global_sessions_from_file": green.global_sessions_from_file,
    "green_trips_source": green.green_trips_source,
    "parse_timestamp": green.parse_timestamp,
    "decode_green_trips_strict": green.decode_green_trips_strict,
    "ingest_green_trips": green.ingest_green_trips,
    "ingest_green_trips_rejects": green.ingest_green_trips_rejects,
    "five_minute_zone_revenue": green.five_minute_zone_revenue,
    "hourly_zone_tips": green.hourly_zone_tips,
    "hourly_total_tips": green.hourly_total_tips,
    "global_sessions_by_zone": green.global_sessions_by_zone,
    "zone_sessions": green.zone_sessions,
    "sessions_by_trips": green.sessions_by_trips,
    "global_sessions_stream": global_sessions_stream,
    "repair_green_trips": repairs.repair_green_trips,
    # tolls
    "decode_toll_lines": tolls.decode_toll_lines,
    "parse_ctime": tolls.parse_ctime,
    "ingest_tolls": tolls.ingest_tolls,
    "ingest_tolls_rejects": tolls.ingest_tolls_rejects,
    "toll_top_rows": tolls.toll_top_rows,
    "encode_toll_lines": tolls.encode_toll_lines,
    # ATM requests and bank_branch
    "valid_atm_filter": bank.valid_atm_filter,
    "assign_transaction_ids": bank.assign_transaction_ids,
    "encode_transactions": bank.encode_transactions,
    "atm_round_trip": bank.atm_round_trip,
    "console_tail": bank.console_tail,
    "per_key_ordered_read": bank.per_key_ordered_read,
    "split_keyed_lines": bank.split_keyed_lines,
    "keyed_publish": bank.keyed_publish,
    "keyed_round_trip": bank.keyed_round_trip,
    # consumer groups
    "unconsumed_messages": consumer_groups.unconsumed_messages,
    "consumer_lag": consumer_groups.consumer_lag,
    "group_lag_summary": consumer_groups.group_lag_summary,
    "replay_from_earliest": consumer_groups.replay_from_earliest,
    "replay_shifted": consumer_groups.replay_shifted,
    "earliest_positions": consumer_groups.earliest_positions,
    "shifted_positions": consumer_groups.shifted_positions,
    "ingest_unconsumed_rides": consumer_groups.ingest_unconsumed_rides,
    "reset_and_resume": consumer_groups.reset_and_resume,
    # data quality
    "record_count_metric": quality.record_count_metric,
    "reject_summary": quality.reject_summary,
    "redelivery_report": quality.redelivery_report,
    "lateness_labels": quality.lateness_labels,
    "late_arrival_profile": quality.late_arrival_profile,
    "late_drop_report": quality.late_drop_report,
    "trip_file_quality": quality.trip_file_quality,
    # both fleets, plazas and groups over time
    "hourly_fleet_revenue": fleet.hourly_fleet_revenue,
    "zone_pair_trips": fleet.zone_pair_trips,
    "taxis_in_use": fleet.taxis_in_use,
    "plaza_flows": tolls.plaza_flows,
    "plaza_congestion": tolls.plaza_congestion,
    "zone_demand_forecast": forecast.zone_demand_forecast,
    "consumer_lag_history": consumer_groups.consumer_lag_history,
    "messages_read_again": consumer_groups.messages_read_again,
    "transaction_audit": bank.transaction_audit,
    "shared_rides": fleet.shared_rides,
    "fare_estimate": fares.fare_estimate,
    "field_drift": drift.field_drift,
    "publish_after_failure": publishing.publish_after_failure,
}
