"""Each report against an SQL statement of the same result, over the sf0.01 tables and the
table copies with nulls, repeated rows and repeated keys."""

import pytest

from relworks.plans import activity, catalogue, profiles, related
from tests.oracle import assert_same

CASES = [
    (profiles.younger_than, profiles.YOUNGER_THAN_SQL),
    (profiles.average_age, profiles.AVERAGE_AGE_SQL),
    (profiles.average_birth_year, profiles.AVERAGE_BIRTH_YEAR_SQL),
    (profiles.filter_birth_months, profiles.FILTER_BIRTH_MONTHS_SQL),
    (profiles.birthdays_by_weekday, profiles.BIRTHDAYS_BY_WEEKDAY_SQL),
    (profiles.gender_totals, profiles.GENDER_TOTALS_SQL),
    (profiles.likes_by_gender, profiles.LIKES_BY_GENDER_SQL),
    (profiles.likes_received_by_young_users, profiles.LIKES_RECEIVED_BY_YOUNG_USERS_SQL),
    (profiles.user_fullname, profiles.USER_FULLNAME_SQL),
    (profiles.full_user_info, profiles.FULL_USER_INFO_SQL),
    (profiles.users_without_profile, profiles.USERS_WITHOUT_PROFILE_SQL),
    (profiles.users_with_channels, profiles.USERS_WITH_CHANNELS_SQL),
    (profiles.channel_owner_directory, profiles.CHANNEL_OWNER_DIRECTORY_SQL),
    (catalogue.channel_engagement, catalogue.CHANNEL_ENGAGEMENT_SQL),
    (catalogue.subscriber_counts, catalogue.SUBSCRIBER_COUNTS_SQL),
    (catalogue.videos_with_categories, catalogue.VIDEOS_WITH_CATEGORIES_SQL),
    (catalogue.category_video_counts, catalogue.CATEGORY_VIDEO_COUNTS_SQL),
    (catalogue.referenced_categories, catalogue.REFERENCED_CATEGORIES_SQL),
    (catalogue.user_activity_summary, catalogue.USER_ACTIVITY_SUMMARY_SQL),
    (catalogue.most_subscribed_channel_videos, catalogue.MOST_SUBSCRIBED_CHANNEL_VIDEOS_SQL),
    (catalogue.channels_with_viral_video, catalogue.CHANNELS_WITH_VIRAL_VIDEO_SQL),
    (catalogue.video_stats, catalogue.VIDEO_STATS_SQL),
    (catalogue.latest_videos, catalogue.LATEST_VIDEOS_SQL),
    (catalogue.sort_by_list, catalogue.SORT_BY_LIST_SQL),
    (catalogue.sort_zeros_last, catalogue.SORT_ZEROS_LAST_SQL),
    (catalogue.column_product, catalogue.COLUMN_PRODUCT_SQL),
    (catalogue.column_product_log, catalogue.COLUMN_PRODUCT_LOG_SQL),
    (catalogue.channel_growth_weekly, catalogue.CHANNEL_GROWTH_WEEKLY_SQL),
    (catalogue.category_engagement, catalogue.CATEGORY_ENGAGEMENT_SQL),
    (catalogue.channel_watch_time, catalogue.CHANNEL_WATCH_TIME_SQL),
    (activity.signup_cohort_retention, activity.SIGNUP_COHORT_RETENTION_SQL),
    (related.related_videos, related.RELATED_VIDEOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, base), base, sql)
