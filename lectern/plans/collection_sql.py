"""Reference SQL (DuckDB dialect) for the stored-collection jobs, used by the tests."""

from lectern.plans.catalog_sql import leading_integer_sql, with_catalog

_FIELDS = ("slug", "speakers", "title", "url", "internalId", "description", "duration",
           "publishedAt", "image_url", "views", "watch_next", "tags")

READ_STORED_TALKS_SQL = """
SELECT _id, title, url, description, speakers, watch_next FROM stored_talks
"""

EXPLODE_STORED_WATCH_NEXT_SQL = """
SELECT _id, p AS position, watch_next[p].watch_next_id AS watch_next_id,
       watch_next[p].watch_next_title AS watch_next_title,
       watch_next[p].watch_next_views AS watch_next_views
FROM (SELECT _id, watch_next, unnest(range(1, len(watch_next) + 1)) AS p FROM stored_talks
      WHERE len(watch_next) > 0)
"""

UPSERT_CATALOG_SQL = with_catalog("""
SELECT * FROM catalog
UNION ALL
SELECT * FROM stored_talks WHERE _id NOT IN (SELECT _id FROM catalog)
""")

STALE_STORED_DOCUMENTS_SQL = with_catalog("""
SELECT s._id, s.title,
       s._id IN (SELECT id FROM details WHERE id IS NOT NULL) AS in_details
FROM stored_talks s WHERE s._id NOT IN (SELECT _id FROM catalog)
""")

CATALOG_CHANGES_SQL = with_catalog(f"""
SELECT coalesce(n._id, o._id) AS _id,
       CASE WHEN o._id IS NULL THEN 'added' WHEN n._id IS NULL THEN 'kept'
            WHEN len(d) = 0 THEN 'unchanged' ELSE 'changed' END AS change,
       CASE WHEN o._id IS NOT NULL AND n._id IS NOT NULL THEN d ELSE [] END AS changed_fields
FROM (SELECT o._id AS oid, n._id AS nid, list_sort(list_filter([{", ".join(
    f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(_FIELDS))}],
    lambda x: x IS NOT NULL)) AS d
      FROM stored_talks o FULL JOIN catalog n ON o._id = n._id) q
LEFT JOIN stored_talks o ON o._id = q.oid
LEFT JOIN catalog n ON n._id = q.nid
""")

VIEW_GROWTH_SQL = with_catalog(f"""
SELECT _id, stored_count, new_count, new_count - stored_count AS growth FROM (
  SELECT s._id, {leading_integer_sql('s.views')} AS stored_count,
         {leading_integer_sql('c.views')} AS new_count
  FROM stored_talks s JOIN catalog c ON s._id = c._id)
WHERE stored_count IS NOT NULL AND new_count IS NOT NULL
""")

TRENDING_TALKS_SQL = with_catalog(f"""
SELECT row_number() OVER (ORDER BY growth DESC, _id) AS rank, _id, growth, new_count FROM (
  SELECT _id, new_count - stored_count AS growth, new_count FROM (
    SELECT s._id, {leading_integer_sql('s.views')} AS stored_count,
           {leading_integer_sql('c.views')} AS new_count
    FROM stored_talks s JOIN catalog c ON s._id = c._id)
  WHERE stored_count IS NOT NULL AND new_count IS NOT NULL)
QUALIFY rank <= 20
""")

WRITE_CATALOG_DOCUMENTS_SQL = with_catalog("SELECT * FROM catalog")
