"""Physical plans of the report jobs: no Python UDF, no cartesian product or nested-loop
join, scans read only the columns they need, and single-partition exchanges appear only
where the input is bounded (a top-N head, one partial row per task of a global aggregate,
or one row per partition or bucket)."""

import contextlib
import io
import os

import pytest

from relworks.plans import catalogue, feeds, profiles, reactions, recommend, social, threads

JOBS = [
    feeds.subscription_feed_top10, feeds.feed_sizes, catalogue.channel_engagement, catalogue.subscriber_counts,
    catalogue.category_video_counts, catalogue.user_activity_summary, catalogue.video_stats,
    catalogue.approx_distinct_likers_per_channel, catalogue.approx_viewcount_percentiles,
    catalogue.channel_growth_weekly, catalogue.category_engagement, catalogue.column_product,
    profiles.likes_by_gender, profiles.likes_received_by_young_users, profiles.full_user_info,
    profiles.channel_owner_directory, social.friends_of, social.top_friend, social.conversation_pair_counts,
    social.mutual_friend_requests, social.messages_with_party_names, threads.dangling_comment_parents,
    reactions.video_counters_after_likes, reactions.daily_accepted_likes, reactions.weekly_trending_videos,
    reactions.dedupe_like_requests, reactions.client_request_mix, recommend.subscription_recommendations,
]

BOUNDED_SINGLE_PARTITION = {"most_subscribed_channel_videos", "latest_videos", "top_requested_videos",
                            "likes_received_by_young_users",
                            "late_like_requests", "client_request_mix"}

# Long text columns that none of these jobs needs: a scan that reads them is not pruned.
LONG_TEXT = ["description:", "comment_text:", "body:", "metadata:", "password_hash:"]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    text = plan_text(job(spark, base))
    for bad in FORBIDDEN:
        assert bad not in text, bad
    if job.__name__ not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in text
    for line in text.splitlines():
        if line.startswith("ReadSchema:"):
            assert not any(col in line for col in LONG_TEXT), line


def test_scan_prunes_and_pushes(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    text = plan_text(feeds.subscription_feed_top10(spark, base))
    assert "PushedFilters: [IsNotNull(is_unsubbed), Not(EqualTo(is_unsubbed,true))" in text
    assert "ReadSchema: struct<id:bigint,channel_id:bigint,video_name:string,created_at:timestamp_ntz>" in text
