"""Reference SQL (DuckDB dialect) for the streaming jobs' final results, used by the tests.

Once a stream has consumed its whole log, its output equals a batch query
over the same table; these are those batch queries.
"""

from lectern.plans.catalog_sql import leading_integer_sql, with_catalog
from lectern.plans.requests_sql import (
    ANSWER_TAG_REQUESTS_SQL, ANSWER_WATCH_NEXT_REQUESTS_SQL, DECODED_TAG_CTE,
    DECODED_WATCH_NEXT_CTE)

STREAM_ANSWER_TAG_REQUESTS_SQL = ANSWER_TAG_REQUESTS_SQL
STREAM_ANSWER_WATCH_NEXT_REQUESTS_SQL = ANSWER_WATCH_NEXT_REQUESTS_SQL

STREAM_REQUEST_COUNTS_10MIN_SQL = with_catalog("""
SELECT 'tag_requests' AS log, time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start,
       status, count(*) AS requests
FROM dec GROUP BY ALL
UNION ALL
SELECT 'watch_next_requests', time_bucket(INTERVAL 10 MINUTE, received_at), status, count(*)
FROM wdec GROUP BY ALL
""", DECODED_TAG_CTE, DECODED_WATCH_NEXT_CTE)

STREAM_REQUESTED_TAGS_HOURLY_SQL = with_catalog("""
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, tag, count(*) AS requests
FROM dec WHERE status = 'ok' GROUP BY ALL
""", DECODED_TAG_CTE)

_COUNT = leading_integer_sql("viewedCount")

STREAM_VIEW_COUNTS_SQL = f"""
SELECT relatedId, views, {leading_integer_sql('views')} AS view_count FROM (
  SELECT relatedId,
         arg_max(viewedCount, (coalesce({_COUNT}, -9223372036854775808), {_COUNT} IS NOT NULL,
                               viewedCount)) FILTER (WHERE viewedCount IS NOT NULL) AS views
  FROM related_videos WHERE relatedId IS NOT NULL GROUP BY relatedId)
"""
