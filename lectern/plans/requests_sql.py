"""Reference SQL (DuckDB dialect) for the request-log jobs, used by the tests."""

from lectern.plans.catalog_sql import leading_integer_sql, with_catalog


def _paging(field: str) -> str:
    """DuckDB expressions for one paging field: its value (NULL when absent) and validity."""
    kind = f"json_type(json_extract(jbody, '$.{field}'))"
    text = f"json_extract_string(jbody, '$.{field}')"
    number = f"TRY_CAST({text} AS DOUBLE)"
    return f"""
    CASE WHEN shape <> 'object' OR {kind} IS NULL OR {kind} = 'NULL' THEN NULL
         WHEN {kind} = 'VARCHAR' THEN CASE WHEN regexp_full_match({text}, '[0-9]+')
                                           THEN TRY_CAST({text} AS BIGINT) END
         WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {number} = floor({number})
              THEN TRY_CAST({number} AS BIGINT)
    END AS {field}_v,
    (shape <> 'object' OR {kind} IS NULL OR {kind} = 'NULL' OR coalesce({field}_v >= 0, false))
      AS {field}_ok"""


def _shaped(log: str) -> str:
    return f"""
  SELECT *, CASE WHEN shape = 'object' THEN body END AS jbody FROM (
  SELECT request_id, received_at, body,
         CASE WHEN body IS NULL OR body = '' THEN 'empty'
              WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN 'object'
              ELSE 'bad' END AS shape
  FROM (SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body
        FROM {log} GROUP BY request_id))"""


DECODED_TAG_CTE = f"""dec AS (
  SELECT request_id, received_at, status,
         CASE WHEN status = 'ok' THEN tag END AS tag,
         CASE WHEN status = 'ok' THEN coalesce(nullif(page_v, 0), 1) END AS page,
         CASE WHEN status = 'ok' THEN coalesce(nullif(doc_per_page_v, 0), 10) END AS doc_per_page,
         CASE WHEN status = 'ok' THEN (coalesce(nullif(page_v, 0), 1) - 1)
                                      * coalesce(nullif(doc_per_page_v, 0), 10) END AS skip_rows
  FROM (
    SELECT *, CASE WHEN shape = 'bad' THEN 'bad_json'
                   WHEN tag IS NULL OR tag = '' THEN 'missing_key'
                   WHEN NOT (page_ok AND doc_per_page_ok) THEN 'bad_paging'
                   ELSE 'ok' END AS status
    FROM (
      SELECT *, CASE WHEN shape = 'object' THEN json_extract_string(jbody, '$.tag') END AS tag,
             {_paging('page')}, {_paging('doc_per_page')}
      FROM ({_shaped('tag_requests')}))))"""

DECODED_WATCH_NEXT_CTE = f"""wdec AS (
  SELECT request_id, received_at, status, CASE WHEN status = 'ok' THEN talk_id END AS talk_id
  FROM (
    SELECT *, CASE WHEN shape = 'bad' THEN 'bad_json'
                   WHEN talk_id IS NULL OR talk_id = '' THEN 'missing_key'
                   ELSE 'ok' END AS status
    FROM (SELECT *, CASE WHEN shape = 'object' THEN json_extract_string(jbody, '$._id') END AS talk_id
          FROM ({_shaped('watch_next_requests')}))))"""

RESOLVED_WATCH_NEXT_CTE = """wres AS (
  SELECT w.request_id, w.received_at,
         CASE WHEN w.status = 'ok' AND c._id IS NULL THEN 'not_found' ELSE w.status END AS status,
         w.talk_id, c.watch_next
  FROM wdec w LEFT JOIN catalog c ON w.status = 'ok' AND c._id = w.talk_id)"""

NUMBERED_CTE = """num AS (
  SELECT tag, _id, row_number() OVER (PARTITION BY tag ORDER BY _id) AS rk,
         count(*) OVER (PARTITION BY tag) AS n
  FROM (SELECT DISTINCT _id, unnest(tags) AS tag FROM catalog))"""

DECODE_TAG_REQUESTS_SQL = with_catalog(
    "SELECT request_id, received_at, status, tag, page, doc_per_page, skip_rows FROM dec",
    DECODED_TAG_CTE)

DECODE_WATCH_NEXT_REQUESTS_SQL = with_catalog(
    "SELECT request_id, received_at, status, talk_id FROM wdec", DECODED_WATCH_NEXT_CTE)

ANSWER_TAG_REQUESTS_SQL = with_catalog("""
SELECT d.request_id, d.status, d.page, d.doc_per_page, n.rk - d.skip_rows AS position, n._id
FROM dec d JOIN num n ON d.status = 'ok' AND n.tag = d.tag
                     AND n.rk > d.skip_rows AND n.rk <= d.skip_rows + d.doc_per_page
UNION ALL
SELECT d.request_id, d.status, d.page, d.doc_per_page, NULL, NULL
FROM dec d
WHERE d.status <> 'ok' OR NOT EXISTS (
  SELECT 1 FROM num n WHERE n.tag = d.tag AND n.rk > d.skip_rows
                        AND n.rk <= d.skip_rows + d.doc_per_page)
""", DECODED_TAG_CTE, NUMBERED_CTE)

_RANK = leading_integer_sql("e.watch_next_views")

ANSWER_WATCH_NEXT_REQUESTS_SQL = with_catalog(f"""
SELECT request_id, status, talk_id,
       row_number() OVER (PARTITION BY request_id ORDER BY {_RANK} IS NULL, {_RANK} DESC,
         e.watch_next_id NULLS FIRST, e.watch_next_slug NULLS FIRST,
         e.watch_next_title NULLS FIRST, e.watch_next_views NULLS FIRST) AS position,
       e.watch_next_id, e.watch_next_slug, e.watch_next_title, e.watch_next_views
FROM (SELECT request_id, status, talk_id, unnest(watch_next) AS e FROM wres
      WHERE status = 'ok' AND len(watch_next) > 0)
UNION ALL
SELECT request_id, status, CASE WHEN status IN ('ok', 'not_found') THEN talk_id END,
       NULL, NULL, NULL, NULL, NULL
FROM wres WHERE status <> 'ok' OR watch_next IS NULL OR len(watch_next) = 0
""", DECODED_WATCH_NEXT_CTE, RESOLVED_WATCH_NEXT_CTE)

REDELIVERED_REQUESTS_SQL = """
SELECT log, sum(n) AS deliveries, count(*) AS requests, count(*) FILTER (WHERE n > 1) AS redelivered,
       sum(n) - count(*) AS extra_rows
FROM (SELECT 'tag_requests' AS log, request_id, count(*) AS n FROM tag_requests GROUP BY request_id
      UNION ALL
      SELECT 'watch_next_requests', request_id, count(*) FROM watch_next_requests GROUP BY request_id)
GROUP BY log
"""

REQUEST_STATUS_COUNTS_SQL = with_catalog("""
SELECT 'tag_requests' AS log, CAST(received_at AS DATE) AS day, status, count(*) AS requests
FROM dec GROUP BY ALL
UNION ALL
SELECT 'watch_next_requests', CAST(received_at AS DATE), status, count(*) FROM wres GROUP BY ALL
""", DECODED_TAG_CTE, DECODED_WATCH_NEXT_CTE, RESOLVED_WATCH_NEXT_CTE)

HOT_REQUESTED_TAGS_SQL = with_catalog("""
SELECT row_number() OVER (ORDER BY r.requests DESC, r.tag) AS rank, r.tag, r.requests,
       coalesce(s.talks, 0) AS talks
FROM (SELECT tag, count(*) AS requests FROM dec WHERE status = 'ok' GROUP BY tag) r
LEFT JOIN (SELECT tag, count(DISTINCT _id) AS talks
           FROM (SELECT _id, unnest(tags) AS tag FROM catalog) GROUP BY tag) s ON r.tag = s.tag
QUALIFY rank <= 20
""", DECODED_TAG_CTE)

REQUESTED_PAGE_DEPTH_SQL = with_catalog("""
SELECT page, count(*) AS requests,
       count(*) FILTER (WHERE s.talks IS NULL OR d.skip_rows >= s.talks) AS empty_answers
FROM dec d LEFT JOIN (SELECT tag, count(DISTINCT _id) AS talks
                      FROM (SELECT _id, unnest(tags) AS tag FROM catalog) GROUP BY tag) s
  ON d.tag = s.tag
WHERE d.status = 'ok' GROUP BY page
""", DECODED_TAG_CTE)

REPEATED_PAGE_REQUESTS_SQL = with_catalog("""
SELECT tag, page, doc_per_page, count(*) AS requests, min(received_at) AS first_at,
       max(received_at) AS last_at
FROM dec WHERE status = 'ok' GROUP BY tag, page, doc_per_page
""", DECODED_TAG_CTE)

UNKNOWN_WATCH_NEXT_IDS_SQL = with_catalog("""
SELECT talk_id, count(*) AS requests FROM wres WHERE status = 'not_found' GROUP BY talk_id
""", DECODED_WATCH_NEXT_CTE, RESOLVED_WATCH_NEXT_CTE)

TOP_REQUESTED_TALKS_SQL = with_catalog("""
SELECT row_number() OVER (ORDER BY requests DESC, talk_id) AS rank, talk_id, requests, entries
FROM (SELECT talk_id, count(*) AS requests, max(coalesce(len(watch_next), 0)) AS entries
      FROM wres WHERE status = 'ok' GROUP BY talk_id)
QUALIFY rank <= 20
""", DECODED_WATCH_NEXT_CTE, RESOLVED_WATCH_NEXT_CTE)

DECODE_TAG_RESPONSES_SQL = with_catalog("""
SELECT a.request_id, a.position, c._id, c.internalId, c.title, c.description,
       coalesce(c.speakers, '') AS speaker, coalesce(c.url, '') AS url,
       coalesce(c.image_url, '') AS image_url, coalesce(c.views, '0') AS views,
       coalesce(c.watch_next, []) AS watch_next,
       (c.internalId IS NOT NULL AND c.title IS NOT NULL AND c.description IS NOT NULL)
         AS is_complete
FROM (SELECT d.request_id, n.rk - d.skip_rows AS position, n._id
      FROM dec d JOIN num n ON d.status = 'ok' AND n.tag = d.tag
                           AND n.rk > d.skip_rows AND n.rk <= d.skip_rows + d.doc_per_page) a
JOIN catalog c ON c._id = a._id
""", DECODED_TAG_CTE, NUMBERED_CTE)
