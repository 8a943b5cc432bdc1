import pytest

from tansaku.operators import features, feedback, listings
from tansaku.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (listings.clean_listings_job, listings.CLEAN_LISTINGS_SQL),
    (feedback.feedback_validation_job, feedback.FEEDBACK_VALIDATION_SQL),
    (feedback.relevance_labels_job, feedback.RELEVANCE_LABELS_SQL),
    (features.listing_impressions_job, features.LISTING_IMPRESSIONS_SQL),
    (features.listing_action_counts_job, features.LISTING_ACTION_COUNTS_SQL),
    (features.features_daily_job, features.FEATURES_DAILY_SQL),
    (features.latest_features_job, features.LATEST_FEATURES_SQL),
    (features.online_feature_slice_job, features.ONLINE_FEATURE_SLICE_SQL),
    (features.popularity_training_set_job, features.POPULARITY_TRAINING_SET_SQL),
])
def test_against_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)
