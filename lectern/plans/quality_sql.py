"""Reference SQL (DuckDB dialect) for the export audits, used by the tests."""

from lectern.plans.catalog_sql import leading_integer_sql, with_catalog


def _key_audit(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS export, count(*) AS rows, count({key}) AS keyed_rows,
       count(DISTINCT {key}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeat_rows
FROM {table}"""


EXPORT_KEY_AUDIT_SQL = "\nUNION ALL".join([
    _key_audit("talks", "id"), _key_audit("details", "id"), _key_audit("images", "id"),
    _key_audit("related_videos", "internalId"), _key_audit("tags", "id")])


def _orphans(table: str, key: str, known: str) -> str:
    return f"""
SELECT '{table}' AS export, count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT k FROM {known})) AS orphan_rows,
       count(DISTINCT {key}) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT k FROM {known}))
         AS orphan_keys
FROM {table}"""


ORPHAN_EXPORT_ROWS_SQL = """
WITH ids AS (SELECT DISTINCT id AS k FROM talks WHERE id IS NOT NULL),
     iks AS (SELECT DISTINCT interalId AS k FROM details
             WHERE interalId IS NOT NULL AND id IN (SELECT k FROM ids))
""" + "\nUNION ALL".join([
    _orphans("details", "id", "ids"), _orphans("images", "id", "ids"),
    _orphans("related_videos", "internalId", "iks"), _orphans("tags", "id", "ids")])

DANGLING_RELATED_EDGES_SQL = """
SELECT relatedId, count(*) AS edge_rows, count(DISTINCT internalId) AS sources
FROM related_videos
WHERE relatedId IS NOT NULL
  AND relatedId NOT IN (SELECT interalId FROM details WHERE interalId IS NOT NULL)
GROUP BY relatedId
"""

PARSE_VIEW_COUNTS_SQL = f"""
SELECT internalId, relatedId, viewedCount, {leading_integer_sql('viewedCount')} AS view_count
FROM related_videos
"""

CONFLICTING_VIEW_COUNTS_SQL = f"""
SELECT relatedId, count(*) AS edge_rows, count(DISTINCT c) AS distinct_counts,
       min(c) AS min_count, max(c) AS max_count,
       arg_max(viewedCount, (coalesce(c, -9223372036854775808), c IS NOT NULL, viewedCount))
         FILTER (WHERE viewedCount IS NOT NULL) AS kept_views
FROM (SELECT *, {leading_integer_sql('viewedCount')} AS c FROM related_videos)
WHERE relatedId IS NOT NULL
GROUP BY relatedId HAVING count(DISTINCT c) >= 2
"""

UNPARSEABLE_VIEW_COUNTS_SQL = f"""
SELECT viewedCount, {leading_integer_sql('viewedCount')} AS view_count, count(*) AS edge_rows
FROM related_videos
WHERE viewedCount IS NULL OR NOT regexp_full_match(viewedCount, '[+-]?[0-9]+')
   OR TRY_CAST(viewedCount AS BIGINT) IS NULL
GROUP BY viewedCount
"""

CONFLICTING_TALK_ROWS_SQL = """
SELECT 'talks' AS export, id, sum(n) AS rows, count(*) AS versions
FROM (SELECT id, slug, speakers, title, url, count(*) AS n FROM talks WHERE id IS NOT NULL
      GROUP BY ALL) GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'details', id, sum(n), count(*)
FROM (SELECT id, interalId, description, duration, publishedAt, count(*) AS n FROM details
      WHERE id IS NOT NULL GROUP BY ALL) GROUP BY id HAVING count(*) > 1
"""

QUARANTINE_RELATED_EDGES_SQL = f"""
WITH known AS (SELECT DISTINCT interalId AS k FROM details WHERE interalId IS NOT NULL),
r AS (
  SELECT internalId, related_id, relatedId, slug, title, viewedCount,
    CASE WHEN internalId IS NULL THEN 'no_source'
         WHEN relatedId IS NULL THEN 'no_target'
         WHEN internalId = relatedId THEN 'self_loop'
         WHEN internalId NOT IN (SELECT k FROM known) THEN 'unknown_source'
         WHEN relatedId NOT IN (SELECT k FROM known) THEN 'dangling_target'
         WHEN {leading_integer_sql('viewedCount')} IS NULL THEN 'bad_count' END AS reason
  FROM related_videos)
SELECT internalId, related_id, relatedId, slug, title, viewedCount,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN row_number() OVER (PARTITION BY internalId, related_id, relatedId, slug, title,
                                    viewedCount, reason IS NULL) > 1 THEN 'repeat' END AS reason
FROM r
"""

RELATED_TITLE_MISMATCH_SQL = with_catalog("""
SELECT r.relatedId, c._id, c.title AS catalog_title, r.title AS edge_title, count(*) AS edge_rows
FROM related_videos r JOIN catalog c ON c.internalId = r.relatedId
WHERE r.title IS DISTINCT FROM c.title
GROUP BY r.relatedId, c._id, c.title, r.title
""")
