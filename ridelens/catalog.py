"""Every job of the library, by name."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from ridelens.plans.classification.predictions import (
    driver_risk_scores,
    forest_feature_importance,
    forest_roc_curve,
    predict_high_rating,
    saved_forest_scoring,
)
from ridelens.plans.classification.training import (
    forest_depth_tuning,
    forest_kfold_validation,
    high_rating_classification,
)
from ridelens.plans.drivers.activity import inactive_drivers, monthly_inactive_drivers
from ridelens.plans.drivers.ratings import (
    adjusted_driver_ratings,
    driver_scorecard,
    lowest_rated_drivers,
)
from ridelens.plans.evaluation.comparison import model_head_to_head
from ridelens.plans.evaluation.errors import (
    classification_metrics,
    prediction_error_by_make,
    regression_metrics,
)
from ridelens.plans.evaluation.ranking import (
    approx_roc_auc,
    auc_by_rider_group,
    best_alert_threshold,
    roc_auc,
    roc_curve,
    score_calibration,
)
from ridelens.plans.exploration.accounts import approx_active_accounts
from ridelens.plans.exploration.report import exploration_report
from ridelens.plans.exploration.riders import (
    ride_time_features,
    rider_segment_profile,
    student_rides_by_day_part,
    student_rides_by_month,
    student_rides_by_weekday,
)
from ridelens.plans.exploration.vehicles import (
    rating_by_make,
    vehicle_rating_independence,
)
from ridelens.plans.features.encoding import (
    encode_later_rides,
    ride_feature_table,
    vehicle_category_index,
)
from ridelens.plans.features.history import ride_history_features
from ridelens.plans.features.preparation import (
    completed_rides,
    driver_age,
    example_funnel,
    keyless_split,
    rating_label_crosstab,
    train_test_split,
)
from ridelens.plans.features.selection import (
    approx_feature_bins,
    feature_correlations,
    feature_rating_profiles,
    rating_by_reviewed,
    rating_by_vehicle_year,
    review_coverage,
)
from ridelens.plans.quality.audits import (
    column_null_audit,
    key_integrity_audit,
    null_distance_audit,
)
from ridelens.plans.quality.refresh import joined_all_refresh
from ridelens.plans.quality.validation import validate_rides
from ridelens.plans.regression.serving import monthly_backtest, score_unrated_rides
from ridelens.plans.regression.training import (
    lasso_coefficients,
    lasso_holdout_tuning,
    lasso_kfold_tuning,
    lasso_penalty_path,
    predict_rating,
    rating_regression,
    tuned_model_summary,
)
from ridelens.plans.reviews.matching import reviews_with_ratings
from ridelens.plans.reviews.topics import review_topics
from ridelens.plans.reviews.word_ratings import (
    content_word_effects,
    content_word_study,
    review_text_classifier,
    review_word_study,
    top_terms_by_rating,
)
from ridelens.plans.reviews.words import (
    approx_frequent_terms,
    review_preview,
    review_term_counts,
    review_tokens,
    review_vocabulary,
)
from ridelens.plans.study import full_study_run
from ridelens.plans.uploads.loading import (
    csv_type_inference,
    csv_typed_records,
    csv_upload_load,
)
from ridelens.streaming.modelling import (
    stream_model_monitor,
    stream_rating_profile,
    stream_score_rides,
)
from ridelens.streaming.reviews import stream_review_ratings, stream_review_vocabulary
from ridelens.streaming.rides import (
    stream_driver_activity,
    stream_ride_ingest,
    stream_student_rides,
)

# Takes a session and a data folder, and perhaps options.
Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        full_study_run,
        approx_active_accounts,
        exploration_report,
        ride_time_features,
        student_rides_by_day_part,
        student_rides_by_month,
        student_rides_by_weekday,
        rider_segment_profile,
        rating_by_make,
        vehicle_rating_independence,
        inactive_drivers,
        monthly_inactive_drivers,
        driver_scorecard,
        lowest_rated_drivers,
        adjusted_driver_ratings,
        reviews_with_ratings,
        review_word_study,
        content_word_study,
        content_word_effects,
        top_terms_by_rating,
        review_text_classifier,
        review_topics,
        review_tokens,
        review_preview,
        review_vocabulary,
        review_term_counts,
        approx_frequent_terms,
        vehicle_category_index,
        encode_later_rides,
        ride_feature_table,
        completed_rides,
        example_funnel,
        driver_age,
        rating_label_crosstab,
        train_test_split,
        keyless_split,
        ride_history_features,
        review_coverage,
        rating_by_reviewed,
        rating_by_vehicle_year,
        feature_rating_profiles,
        feature_correlations,
        approx_feature_bins,
        score_unrated_rides,
        monthly_backtest,
        lasso_coefficients,
        lasso_penalty_path,
        lasso_holdout_tuning,
        lasso_kfold_tuning,
        tuned_model_summary,
        predict_rating,
        rating_regression,
        forest_feature_importance,
        predict_high_rating,
        driver_risk_scores,
        forest_roc_curve,
        saved_forest_scoring,
        forest_kfold_validation,
        forest_depth_tuning,
        high_rating_classification,
        regression_metrics,
        classification_metrics,
        prediction_error_by_make,
        roc_curve,
        roc_auc,
        best_alert_threshold,
        auc_by_rider_group,
        approx_roc_auc,
        score_calibration,
        model_head_to_head,
        null_distance_audit,
        column_null_audit,
        key_integrity_audit,
        joined_all_refresh,
        validate_rides,
        csv_upload_load,
        csv_type_inference,
        csv_typed_records,
        stream_rating_profile,
        stream_score_rides,
        stream_model_monitor,
        stream_review_ratings,
        stream_review_vocabulary,
        stream_ride_ingest,
        stream_student_rides,
        stream_driver_activity,
    )
}


def get_reference_sql(job: Job) -> str | None:
    """The job's default result as one DuckDB query over the input tables, if SQL can state it."""
    statement = resources.files(job.__module__) / f"{job.__name__}.sql"
    return statement.read_text(encoding="utf-8") if statement.is_file() else None
