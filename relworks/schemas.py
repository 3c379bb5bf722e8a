"""Declared schemas of the video-hosting tables.

Ids are 64-bit, timestamps carry no zone (whole seconds), text is unbounded in storage and
its length limits are checked by the ingestion jobs (``LENGTH_LIMITS``).
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = struct_of(("id", L), ("firstname", S), ("lastname", S), ("username", S), ("email", S),
                ("password_hash", S), ("created_at", TS), ("updated_at", TS), ("is_deleted", B))
USER_DATA = struct_of(("user_id", L), ("gender", S), ("birthday", D), ("country", S), ("hometown", S),
                    ("bio", S), ("created_at", TS), ("updated_at", TS))
CHANNELS = struct_of(("id", L), ("user_id", L), ("channel_name", S), ("description", S),
                   ("primary_language", S), ("created_at", TS), ("updated_at", TS), ("is_deleted", B))
VIDEOS = struct_of(("id", L), ("channel_id", L), ("video_name", S), ("description", S), ("uniq_id", S),
                 ("viewcount", L), ("video_length", L), ("likes_count", L), ("metadata", S),
                 ("created_at", TS), ("updated_at", TS), ("is_deleted", B))
VIDEO_LIKES = struct_of(("user_id", L), ("video_id", L), ("is_dislike", B))
VIDEO_COMMENTS = struct_of(("id", L), ("user_id", L), ("video_id", L), ("comment_text", S),
                         ("parent_comment", L), ("created_at", TS), ("updated_at", TS), ("is_deleted", B))
CHANNEL_SUBSCRIPTIONS = struct_of(("user_id", L), ("channel_id", L), ("created_at", TS),
                                ("is_unsubbed", B), ("unsubbed_at", TS))
VIDEO_CATEGORIES = struct_of(("id", L), ("category_name", S), ("created_at", TS), ("updated_at", TS),
                           ("is_deleted", B))
VIDEO_CATEGORIES_RELATIONS = struct_of(("video_id", L), ("category_id", L))
COMMENT_LIKES = struct_of(("user_id", L), ("comment_id", L), ("is_dislike", B))
LIKE_REQUESTS = struct_of(("seq", L), ("user_id", L), ("video_id", L), ("is_dislike", B), ("client", S),
                        ("requested_at", TS))
FRIEND_REQUESTS = struct_of(("initiator_user_id", L), ("target_user_id", L), ("status", S),
                          ("requested_at", S))
MESSAGES = struct_of(("id", L), ("from_user_id", L), ("to_user_id", L), ("body", S), ("created_at", TS))

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "user_data": USER_DATA,
    "channels": CHANNELS,
    "videos": VIDEOS,
    "video_likes": VIDEO_LIKES,
    "video_comments": VIDEO_COMMENTS,
    "channel_subscriptions": CHANNEL_SUBSCRIPTIONS,
    "video_categories": VIDEO_CATEGORIES,
    "video_categories_relations": VIDEO_CATEGORIES_RELATIONS,
    "comment_likes": COMMENT_LIKES,
    "like_requests": LIKE_REQUESTS,
    "friend_requests": FRIEND_REQUESTS,
    "messages": MESSAGES,
}

# Tables of the video model proper, parents before children.
VIDEO_MODEL = ["users", "user_data", "channels", "videos", "video_likes", "video_comments",
               "channel_subscriptions", "video_categories", "video_categories_relations"]

# Maximum text lengths in characters, as declared by the video model's DDL.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "users": {"firstname": 200, "lastname": 200, "username": 200, "email": 200, "password_hash": 200},
    "user_data": {"gender": 1, "country": 200, "hometown": 200, "bio": 1000},
    "channels": {"channel_name": 200, "description": 1000, "primary_language": 50},
    "videos": {"video_name": 200, "description": 1000, "uniq_id": 20},
    "video_comments": {"comment_text": 1000},
}

# Largest value of an unsigned 24-bit column (the declared type of video_length).
MEDIUMINT_UNSIGNED_MAX = 16_777_215
