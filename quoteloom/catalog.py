"""Job registry, keyed by name. Each job is called as `job(spark, data_dir)` and returns a DataFrame."""

from quoteloom.models.anomalies import score_unusual_market_days
from quoteloom.models.backtest import backtest_asset_forecasts
from quoteloom.models.next_day import forecast_next_close, predict_price_direction
from quoteloom.models.segments import cluster_assets_by_behaviour
from quoteloom.plans.estimates.distinct import approx_distinct_assets
from quoteloom.plans.estimates.quantiles import (
    approx_price_quantiles,
    approx_processing_delay,
)
from quoteloom.plans.history.backfill import backfill_history
from quoteloom.plans.history.relistings import relisted_asset_groups
from quoteloom.plans.history.repair import repair_escaped_names
from quoteloom.plans.history.report_model import export_report_model
from quoteloom.plans.history.sampling import sample_history_for_analysis
from quoteloom.plans.history.upkeep import (
    merge_small_history_files,
    thin_expired_history,
)
from quoteloom.plans.history.versions import (
    asset_name_versions,
    compact_unchanged_quotes,
)
from quoteloom.plans.ingest.details import load_asset_details
from quoteloom.plans.ingest.drift import profile_payload_fields
from quoteloom.plans.ingest.messages import (
    measure_unwrapping_damage,
    parse_extended_quotes,
    parse_snapshot_quotes,
    unwrap_payloads,
)
from quoteloom.plans.ingest.packing import pack_poll_snapshots
from quoteloom.plans.ingest.responses import scan_landed_responses
from quoteloom.plans.market.baskets import (
    category_market_summary,
    watched_quotes,
    watchlist_summary,
)
from quoteloom.plans.market.boards import (
    market_cap_pages,
    market_leaderboard,
    top_assets_per_poll,
)
from quoteloom.plans.market.daily import (
    daily_market_totals,
    daily_top_100,
    top_100_entries_and_exits,
    top_100_price_index,
)
from quoteloom.plans.market.publishing import publish_reports_to_database
from quoteloom.plans.operations.api import (
    api_health_hourly,
    polling_cadence,
    polling_outages,
)
from quoteloom.plans.operations.logs import run_status_from_logs
from quoteloom.plans.operations.topic import consumer_group_lag, topic_partition_health
from quoteloom.plans.prices.candles import price_trend_candles
from quoteloom.plans.prices.changes import quote_price_changes, top_movers_24h
from quoteloom.plans.prices.correlations import (
    comoving_asset_groups,
    top_100_return_correlations,
)
from quoteloom.plans.prices.feeds import consolidate_market_feeds
from quoteloom.plans.prices.rolling import rolling_24h_range
from quoteloom.plans.prices.statistics import asset_price_statistics, price_spikes
from quoteloom.plans.prices.trends import (
    asset_volatility_and_drawdown,
    daily_price_moving_averages,
    smoothed_price_trend,
)
from quoteloom.plans.state.from_history import (
    asset_freshness,
    first_quote_per_asset,
    latest_quote_per_asset,
)
from quoteloom.plans.state.merging import (
    match_batch_to_stored,
    merge_quotes_into_state,
    reconcile_state_with_history,
)
from quoteloom.plans.state.relational import scan_database_table, validate_quotes
from quoteloom.streaming.live.alerts import stream_price_alerts
from quoteloom.streaming.live.displays import (
    stream_change_feed,
    stream_top_100_by_batch,
)
from quoteloom.streaming.live.frequent import approx_most_quoted_assets
from quoteloom.streaming.live.periods import (
    stream_coverage_sessions,
    stream_hourly_candles,
)
from quoteloom.streaming.live.price_check import stream_detail_price_check
from quoteloom.streaming.live.resends import stream_bounded_dedup
from quoteloom.streaming.loaders.audited import audit_micro_batches
from quoteloom.streaming.loaders.current_market import load_current_market
from quoteloom.streaming.loaders.dashboard import refresh_dashboard_from_replies
from quoteloom.streaming.loaders.history import load_topic_into_history
from quoteloom.streaming.loaders.monitor import monitor_running_loaders
from quoteloom.streaming.loaders.policies import (
    load_distinct_history,
    load_first_seen_overwrite,
    load_matched_overwrite,
)
from quoteloom.streaming.loaders.scheduled import scheduled_market_refresh
from quoteloom.streaming.topic.catch_up import track_consumer_catch_up
from quoteloom.streaming.topic.consumers import (
    archive_topic_replay,
    fan_out_raw_and_parsed,
    inspect_topic_tail,
    resume_consumer_group,
)
from quoteloom.streaming.topic.producers import (
    publish_market_snapshots,
    publish_watched_and_details,
)
from quoteloom.streaming.topic.routing import (
    quarantine_bad_messages,
    route_messages_by_key,
)
from quoteloom.streaming.writers.database import (
    load_topic_into_database,
    upsert_into_database,
)
from quoteloom.streaming.writers.parquet import append_sink, overwrite_sink, upsert_sink

_JOBS = (
    # Loaders
    load_current_market,
    load_distinct_history,
    load_first_seen_overwrite,
    load_matched_overwrite,
    audit_micro_batches,
    monitor_running_loaders,
    scheduled_market_refresh,
    load_topic_into_history,
    refresh_dashboard_from_replies,
    # Producers and consumers
    publish_market_snapshots,
    publish_watched_and_details,
    inspect_topic_tail,
    fan_out_raw_and_parsed,
    resume_consumer_group,
    archive_topic_replay,
    route_messages_by_key,
    quarantine_bad_messages,
    track_consumer_catch_up,
    # Writers
    upsert_into_database,
    load_topic_into_database,
    overwrite_sink,
    append_sink,
    upsert_sink,
    # Live analytics
    stream_price_alerts,
    stream_change_feed,
    stream_top_100_by_batch,
    approx_most_quoted_assets,
    stream_hourly_candles,
    stream_coverage_sessions,
    stream_detail_price_check,
    stream_bounded_dedup,
    # Payloads
    load_asset_details,
    profile_payload_fields,
    unwrap_payloads,
    measure_unwrapping_damage,
    parse_snapshot_quotes,
    parse_extended_quotes,
    pack_poll_snapshots,
    scan_landed_responses,
    # Current state
    first_quote_per_asset,
    latest_quote_per_asset,
    asset_freshness,
    match_batch_to_stored,
    merge_quotes_into_state,
    reconcile_state_with_history,
    validate_quotes,
    scan_database_table,
    # History
    backfill_history,
    relisted_asset_groups,
    repair_escaped_names,
    export_report_model,
    sample_history_for_analysis,
    compact_unchanged_quotes,
    asset_name_versions,
    merge_small_history_files,
    thin_expired_history,
    # Market
    watched_quotes,
    watchlist_summary,
    category_market_summary,
    market_cap_pages,
    market_leaderboard,
    top_assets_per_poll,
    daily_top_100,
    top_100_entries_and_exits,
    daily_market_totals,
    top_100_price_index,
    publish_reports_to_database,
    # Prices
    price_trend_candles,
    quote_price_changes,
    top_movers_24h,
    top_100_return_correlations,
    comoving_asset_groups,
    rolling_24h_range,
    asset_price_statistics,
    price_spikes,
    daily_price_moving_averages,
    asset_volatility_and_drawdown,
    smoothed_price_trend,
    consolidate_market_feeds,
    # Estimates
    approx_distinct_assets,
    approx_price_quantiles,
    approx_processing_delay,
    # Operations
    api_health_hourly,
    polling_outages,
    polling_cadence,
    run_status_from_logs,
    consumer_group_lag,
    topic_partition_health,
    # Models
    score_unusual_market_days,
    backtest_asset_forecasts,
    forecast_next_close,
    predict_price_direction,
    cluster_assets_by_behaviour,
)

JOBS = {job.__name__: job for job in _JOBS}
