"""Declared shapes of the exports and of the catalog document."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns each export must carry, by header name. Exports may carry more
# columns, in any order; these are the ones the build reads.
TALK_COLUMNS = ("id", "slug", "speakers", "title", "url")
DETAIL_COLUMNS = ("id", "interalId", "description", "duration", "publishedAt")
IMAGE_COLUMNS = ("id", "url")
RELATED_COLUMNS = ("internalId", "related_id", "relatedId", "slug", "title", "viewedCount")
TAG_COLUMNS = ("id", "tag")

REQUIRED_COLUMNS = {
    "talks": ("id",),
    "details": DETAIL_COLUMNS,
    "images": IMAGE_COLUMNS,
    "related_videos": RELATED_COLUMNS,
    "tags": TAG_COLUMNS,
}

# Column order of each export as the build compares whole rows.
EXPORT_COLUMNS = {
    "talks": TALK_COLUMNS,
    "details": DETAIL_COLUMNS,
    "images": IMAGE_COLUMNS,
    "related_videos": RELATED_COLUMNS,
    "tags": TAG_COLUMNS,
}

WATCH_NEXT_FIELDS = ("watch_next_id", "watch_next_slug", "watch_next_title", "watch_next_views")

WATCH_NEXT_ELEMENT = T.StructType([T.StructField(f, T.StringType()) for f in WATCH_NEXT_FIELDS])

CATALOG_STRING_COLUMNS = (
    "_id", "slug", "speakers", "title", "url", "internalId", "description",
    "duration", "publishedAt", "image_url", "views",
)

CATALOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CATALOG_STRING_COLUMNS]
    + [
        T.StructField("watch_next", T.ArrayType(WATCH_NEXT_ELEMENT)),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)

# The fields the request handlers' read model declares for a stored talk.
READ_MODEL_COLUMNS = ("_id", "title", "url", "description", "speakers", "watch_next")

CARD_COLUMNS = (
    "_id", "internalId", "title", "description", "speaker", "url",
    "image_url", "views", "watch_next", "is_complete",
)
