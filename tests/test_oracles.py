"""Jobs compared with independent DuckDB statements over the same tables."""

import pytest

from tests.frames import assert_same, data_dir, duck
from tidemark.plans import bars, dataset, features, reports, research, scores

CASES = [
    ("ingest", bars.ingest_vendor_bars, bars.BARS_SQL, ["symbol", "date"]),
    ("coverage", bars.bar_coverage_report, bars.BAR_COVERAGE_SQL, ["symbol"]),
    ("tick_bars", bars.ticks_to_bars, bars.DAILY_TICK_BARS_SQL, ["symbol", "bucket_start"]),
    ("bar_revisions", bars.bar_revisions, bars.BAR_REVISIONS_SQL, ["symbol", "bucket_start"]),
    ("score_profile", research.score_return_profile, research.SCORE_RETURN_PROFILE_SQL, ["model", "role", "tenth"]),
    ("price_range", features.price_range, features.PRICE_RANGE_SQL, ["symbol", "date"]),
    ("forward_label", features.forward_label, features.FORWARD_LABEL_SQL, ["symbol", "date"]),
    ("log_return", features.log_return, features.LOG_RETURN_SQL, ["symbol", "date"]),
    ("rolling_return", features.rolling_return, features.ROLLING_RETURN_SQL, ["symbol", "date"]),
    ("rolling_volume", features.rolling_volume, features.ROLLING_VOLUME_SQL, ["symbol", "date"]),
    ("rolling_price", features.rolling_price, features.ROLLING_PRICE_SQL, ["symbol", "date"]),
    ("bollinger", features.bollinger_bands, features.BOLLINGER_BANDS_SQL, ["symbol", "date"]),
    ("bollinger_flags", features.bollinger_flags, features.BOLLINGER_FLAGS_SQL, ["symbol", "date"]),
    ("chaikin", features.chaikin_ad, features.CHAIKIN_AD_SQL, ["symbol", "date"]),
    ("obv", features.obv, features.OBV_SQL, ["symbol", "date"]),
    ("sma_signal", features.sma_cross_signal, features.SMA_CROSS_SIGNAL_SQL, ["symbol", "date"]),
    ("ma_flags", features.ma_cross_flags, features.MA_CROSS_FLAGS_SQL, ["symbol", "date"]),
    ("by_method", dataset.features_by_method, dataset.FEATURES_BY_METHOD_SQL, ["method"]),
    ("best_iteration", scores.best_iteration, scores.BEST_ITERATION_SQL, ["run_id", "model", "metric"]),
    ("score_stddev", scores.score_stddev, scores.SCORE_STDDEV_SQL, ["model", "symbol", "role"]),
    ("roc_auc", scores.roc_auc, scores.ROC_AUC_SQL, ["model", "symbol", "role"]),
    ("score_deciles", scores.score_deciles, scores.SCORE_DECILES_SQL, ["model", "symbol", "role", "k"]),
    ("scored_bars", scores.scored_bars, scores.SCORED_BARS_SQL, ["model", "symbol", "role", "date"]),
    ("decile_strength", scores.decile_strength, scores.DECILE_STRENGTH_SQL, ["model", "symbol", "role", "date"]),
    ("score_distribution", scores.score_distribution, scores.SCORE_DISTRIBUTION_SQL, ["model", "role", "bin"]),
    ("atr_sma", features.atr_sma, features.ATR_SMA_SQL, ["symbol", "date"]),
    ("chaikin_norm", features.chaikin_ad_normalized, features.CHAIKIN_AD_NORMALIZED_SQL, ["symbol", "date"]),
    ("latest_results", reports.latest_backtest_results, reports.LATEST_BACKTEST_RESULTS_SQL,
     ["file_name", "name"]),
    ("result_files", reports.read_result_files, reports.READ_RESULT_FILES_SQL,
     ["symbol", "role", "strategy", "run_ts", "name"]),
    ("comparison", reports.strategy_comparison, reports.STRATEGY_COMPARISON_SQL,
     ["strategy", "symbol", "role", "metric"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, sf, name, job, sql, keys):
    d = data_dir(sf)
    assert_same(job(spark, d), duck(d).execute(sql).df(), keys)
