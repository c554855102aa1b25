"""Registry of batch and streaming jobs, keyed by name."""

from airtally.plans.estimates import distinct, quantiles
from airtally.plans.graphs import channels as channel_graphs
from airtally.plans.graphs import games as game_graphs
from airtally.plans.insights import (
    backtest,
    broadcasts,
    loyalty,
    markets,
    outliers,
    scorecards,
)
from airtally.plans.insights import channels as channel_insights
from airtally.plans.models import (
    early_loyalty,
    forecasts,
    inflation,
    recommendations,
    segments,
)
from airtally.plans.models import genres as genre_model
from airtally.plans.publishing import extract, history
from airtally.plans.quality import channels as channel_quality
from airtally.plans.quality import inputs as input_quality
from airtally.plans.scoring import jobs as scoring
from airtally.plans.upkeep import channels as channel_upkeep
from airtally.plans.upkeep import genres as genre_upkeep
from airtally.plans.upkeep import retention
from airtally.plans.upkeep import samples as sample_upkeep
from airtally.streaming import channels as live_channels
from airtally.streaming import events, rolling, scores, windows

# Each batch job takes a SparkSession and an input source, and returns a DataFrame.
BATCH_JOBS = {
    job.__name__: job
    for job in (
        scoring.scorecard,
        scoring.scorecard_by_channel_id,
        scoring.channel_profile,
        scoring.content_mix,
        scoring.channel_game_activity,
        scoring.channel_acv,
        scoring.loyalty_scores,
        scoring.viewer_fences,
        scoring.clean_samples,
        scoring.title_audience,
        scoring.variety_scores,
        scoring.game_variety,
        scoring.game_shares,
        scoring.title_shares,
        scoring.genre_shares,
        scoring.stage_counts,
        history.scorecard_backfill,
        history.scorecard_merge,
        extract.sliced_sample_extract,
        sample_upkeep.sample_export_ingest,
        sample_upkeep.sample_export_merge,
        sample_upkeep.sample_slot_compaction,
        sample_upkeep.sample_gap_repair,
        retention.sample_store_purge,
        sample_upkeep.daily_rollup_merge,
        sample_upkeep.rollup_channel_profile,
        channel_upkeep.channel_upsert,
        channel_upkeep.channel_history,
        genre_upkeep.genre_file_load,
        genre_upkeep.genre_lookup_merge,
        genre_upkeep.genre_upload_impact,
        genre_upkeep.unmapped_titles,
        genre_upkeep.title_match_suggestions,
        input_quality.input_quality_report,
        input_quality.collector_outages,
        input_quality.late_arrival_report,
        channel_quality.unscored_channel_reasons,
        channel_quality.shared_channel_names,
        loyalty.loyalty_tiers_by_language,
        loyalty.loyalty_calibration,
        loyalty.loyalty_sensitivity,
        backtest.loyalty_backtest,
        loyalty.genre_loyalty,
        loyalty.game_audience_lift,
        scorecards.scorecard_segments,
        scorecards.sponsor_shortlist,
        scorecards.tier_migration,
        scorecards.score_correlations,
        channel_insights.acv_standing,
        channel_insights.period_channel_trend,
        channel_insights.rolling_game_variety,
        channel_insights.audience_level_shift,
        channel_insights.channel_audience_share,
        outliers.repeated_outlier_trim,
        markets.game_market,
        markets.prime_time_grid,
        markets.trending_games,
        markets.genre_weekly_share,
        markets.daily_game_peaks,
        markets.language_hours_as_of,
        broadcasts.broadcast_sessions,
        broadcasts.game_switch_retention,
        broadcasts.game_transitions,
        broadcasts.viewer_spike_episodes,
        game_graphs.game_pair_affinity,
        game_graphs.game_families,
        game_graphs.genre_spread,
        game_graphs.game_switch_rank,
        channel_graphs.similar_channels,
        channel_graphs.channel_game_effects,
        channel_graphs.name_reuse_groups,
        quantiles.approx_outlier_filter,
        quantiles.approx_game_quantiles,
        quantiles.approx_loyalty_tiers,
        distinct.approx_active_channels,
        distinct.approx_genre_overlap,
        segments.channel_segments,
        forecasts.channel_churn_forecast,
        forecasts.acv_forecast,
        early_loyalty.early_loyalty_forecast,
        recommendations.game_recommendations,
        genre_model.genre_prediction,
        inflation.inflated_audience_detection,
    )
}

STREAMING_JOBS = {
    "scorecard": scores.ScorecardJob,
    "rolling_scorecard": rolling.RollingScorecardJob,
    "game_variety": scores.GameVarietyJob,
    "content_mix": live_channels.ContentMixJob,
    "live_status": live_channels.LiveStatusJob,
    "hourly_game_audience": windows.HourlyGameAudienceJob,
    "sliding_channel_acv": windows.SlidingChannelAcvJob,
    "broadcast_sessions": windows.BroadcastSessionsJob,
    "sample_dedup": events.SampleDedupJob,
    "spike_alerts": events.SpikeAlertsJob,
}
