"""Reference SQL (DuckDB dialect) for the catalog jobs, used by the tests.

Each constant is a complete query over views named after the tables. The
catalog itself is spelled once, as ``CATALOG_SQL``, and the other queries wrap
it in a ``WITH catalog AS (...)`` clause. Strings compare by code point in
DuckDB, as in Spark. DuckDB sorts NULLs last by default, so every ORDER BY
spells its NULL order out.
"""

LEADING_INTEGER_SQL = r"TRY_CAST(NULLIF(regexp_extract({v}, '^[\s\x0B]*([+-]?[0-9]+)', 1), '') AS BIGINT)"


def leading_integer_sql(v: str) -> str:
    return LEADING_INTEGER_SQL.format(v=v)


CATALOG_SQL = f"""
WITH t AS (
  SELECT id, slug, speakers, title, url FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY slug DESC NULLS LAST,
      speakers DESC NULLS LAST, title DESC NULLS LAST, url DESC NULLS LAST) AS rn
    FROM talks WHERE id IS NOT NULL) WHERE rn = 1
), d AS (
  SELECT id, interalId AS internalId, description, duration, publishedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY interalId DESC NULLS LAST,
      description DESC NULLS LAST, duration DESC NULLS LAST, publishedAt DESC NULLS LAST) AS rn
    FROM details WHERE id IS NOT NULL) WHERE rn = 1
), img AS (
  SELECT id, min(url) AS image_url FROM images WHERE id IS NOT NULL GROUP BY id
), tg AS (
  SELECT id, coalesce(list(tag ORDER BY tag) FILTER (WHERE tag IS NOT NULL), []) AS tags
  FROM tags WHERE id IS NOT NULL GROUP BY id
), v AS (
  SELECT relatedId, viewedCount AS views FROM (
    SELECT relatedId, viewedCount, row_number() OVER (PARTITION BY relatedId
      ORDER BY {leading_integer_sql('viewedCount')} DESC NULLS LAST, viewedCount DESC) AS rn
    FROM related_videos WHERE relatedId IS NOT NULL AND viewedCount IS NOT NULL) WHERE rn = 1
), wn AS (
  SELECT internalId, list({{'watch_next_id': related_id, 'watch_next_slug': slug,
      'watch_next_title': title, 'watch_next_views': viewedCount}}
      ORDER BY related_id NULLS FIRST, slug NULLS FIRST, title NULLS FIRST,
               viewedCount NULLS FIRST) AS watch_next
  FROM related_videos WHERE internalId IS NOT NULL GROUP BY internalId
)
SELECT t.id AS _id, t.slug, t.speakers, t.title, t.url, d.internalId, d.description,
       d.duration, d.publishedAt, img.image_url, v.views, wn.watch_next, tg.tags
FROM t LEFT JOIN d ON t.id = d.id
       LEFT JOIN img ON t.id = img.id
       LEFT JOIN tg ON t.id = tg.id
       LEFT JOIN v ON d.internalId = v.relatedId
       LEFT JOIN wn ON d.internalId = wn.internalId
"""


def with_catalog(select_sql: str, *ctes: str) -> str:
    """Wrap a query over ``catalog`` (and further ``name AS (...)`` clauses) with the catalog definition."""
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH catalog AS ({CATALOG_SQL}){extra}\n{select_sql}"


BUILD_CATALOG_SQL = CATALOG_SQL

TALKS_BY_TAG_SQL = with_catalog("""
SELECT row_number() OVER (ORDER BY _id) AS position, * FROM (
  SELECT * FROM catalog WHERE list_contains(tags, 'education')
  ORDER BY _id LIMIT 10 OFFSET 20)
""")

WATCH_NEXT_BY_ID_SQL = with_catalog(f"""
SELECT _id, row_number() OVER (ORDER BY {leading_integer_sql('e.watch_next_views')} IS NULL,
         {leading_integer_sql('e.watch_next_views')} DESC, e.watch_next_id NULLS FIRST,
         e.watch_next_slug NULLS FIRST, e.watch_next_title NULLS FIRST,
         e.watch_next_views NULLS FIRST) AS position,
       e.watch_next_id, e.watch_next_slug, e.watch_next_title, e.watch_next_views
FROM (SELECT _id, unnest(watch_next) AS e FROM catalog WHERE _id = '1')
""")

RANK_WATCH_NEXT_ALL_SQL = with_catalog(f"""
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY
         {leading_integer_sql('e.watch_next_views')} IS NULL,
         {leading_integer_sql('e.watch_next_views')} DESC, e.watch_next_id NULLS FIRST,
         e.watch_next_slug NULLS FIRST, e.watch_next_title NULLS FIRST,
         e.watch_next_views NULLS FIRST) AS position,
       e.watch_next_id, e.watch_next_slug, e.watch_next_title, e.watch_next_views
FROM (SELECT _id, unnest(watch_next) AS e FROM catalog)
""")

TALK_CARDS_SQL = with_catalog("""
SELECT _id, internalId, title, description, coalesce(speakers, '') AS speaker,
       coalesce(url, '') AS url, coalesce(image_url, '') AS image_url,
       coalesce(views, '0') AS views, coalesce(watch_next, []) AS watch_next,
       (internalId IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL) AS is_complete
FROM catalog
""")

EDUCATION_FEED_CARDS_SQL = with_catalog("""
SELECT row_number() OVER (ORDER BY _id) AS position, _id, internalId, title, description,
       coalesce(speakers, '') AS speaker, coalesce(url, '') AS url,
       coalesce(image_url, '') AS image_url, coalesce(views, '0') AS views,
       coalesce(watch_next, []) AS watch_next,
       (internalId IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL) AS is_complete
FROM (SELECT * FROM catalog WHERE list_contains(tags, 'education') ORDER BY _id LIMIT 6)
""")

TAG_PAGE_INDEX_SQL = with_catalog("""
SELECT tag, (rk - 1) // 6 + 1 AS page, (rk - 1) % 6 + 1 AS position, _id,
       least(n, ((rk - 1) // 6 + 1) * 6) - (rk - 1) // 6 * 6 = 6 AS page_full,
       n > ((rk - 1) // 6 + 1) * 6 AS has_more
FROM (
  SELECT tag, _id, row_number() OVER (PARTITION BY tag ORDER BY _id) AS rk,
         count(*) OVER (PARTITION BY tag) AS n
  FROM (SELECT DISTINCT _id, unnest(tags) AS tag FROM catalog))
""")

CATALOG_COMPLETENESS_SQL = with_catalog("""
SELECT count(*) AS talks,
       count(*) FILTER (WHERE internalId IS NULL) AS no_details,
       count(*) FILTER (WHERE image_url IS NULL) AS no_image,
       count(*) FILTER (WHERE views IS NULL) AS no_views,
       count(*) FILTER (WHERE watch_next IS NULL) AS no_watch_next,
       count(*) FILTER (WHERE tags IS NULL) AS no_tags,
       count(*) FILTER (WHERE len(tags) = 0) AS empty_tags,
       count(*) FILTER (WHERE internalId IS NULL OR title IS NULL OR description IS NULL) AS incomplete
FROM catalog
""")

BUILD_COUNTS_SQL = "SELECT count(*) AS rows, count(id) AS keyed_rows FROM talks"

TAG_RANK_TABLE_SQL = with_catalog("""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY _id) AS rank, _id,
       count(*) OVER (PARTITION BY tag) AS tag_talks
FROM (SELECT DISTINCT _id, unnest(tags) AS tag FROM catalog)
""")
