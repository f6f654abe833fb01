"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests."""

from lectern.plans.catalog_sql import leading_integer_sql, with_catalog

TAG_TALK_COUNTS_SQL = with_catalog("""
SELECT tag, count(DISTINCT _id) AS talks, count(*) AS tag_rows
FROM (SELECT _id, unnest(tags) AS tag FROM catalog) GROUP BY tag
""")

TOP_TAGS_SQL = with_catalog("""
SELECT row_number() OVER (ORDER BY talks DESC, tag) AS rank, tag, talks FROM (
  SELECT tag, count(DISTINCT _id) AS talks
  FROM (SELECT _id, unnest(tags) AS tag FROM catalog) GROUP BY tag)
QUALIFY rank <= 20
""")

TAG_COOCCURRENCE_SQL = with_catalog("""
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS talks
FROM (SELECT DISTINCT _id, unnest(tags) AS tag FROM catalog) a
JOIN (SELECT DISTINCT _id, unnest(tags) AS tag FROM catalog) b ON a._id = b._id AND a.tag < b.tag
GROUP BY a.tag, b.tag
""")

MOST_VIEWED_TALKS_SQL = with_catalog(f"""
SELECT row_number() OVER (ORDER BY view_count DESC, _id) AS rank, _id, title, views, view_count
FROM (SELECT _id, title, views, {leading_integer_sql('views')} AS view_count FROM catalog)
WHERE view_count IS NOT NULL
QUALIFY rank <= 100
""")

MOST_VIEWED_PER_TAG_SQL = with_catalog(f"""
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY view_count DESC, _id) AS rank,
       _id, view_count
FROM (SELECT DISTINCT _id, {leading_integer_sql('views')} AS view_count, unnest(tags) AS tag
      FROM catalog)
WHERE view_count IS NOT NULL
QUALIFY rank <= 5
""")

SPEAKER_TALK_COUNTS_SQL = with_catalog(f"""
SELECT speakers, count(*) AS talks, sum(view_count) AS total_views,
       arg_min(_id, (-view_count, _id)) FILTER (WHERE view_count IS NOT NULL) AS top_id
FROM (SELECT _id, speakers, {leading_integer_sql('views')} AS view_count FROM catalog)
WHERE speakers IS NOT NULL
GROUP BY speakers
""")

DURATION_BY_TAG_SQL = with_catalog("""
SELECT tag, count(s) AS timed_talks, avg(s) AS avg_seconds, min(s) AS min_seconds,
       max(s) AS max_seconds
FROM (SELECT DISTINCT _id, CASE WHEN regexp_full_match(duration, '[0-9]+')
                                THEN TRY_CAST(duration AS BIGINT) END AS s,
             unnest(tags) AS tag FROM catalog)
GROUP BY tag
""")

TALKS_BY_PUBLISH_YEAR_SQL = with_catalog("""
SELECT CASE WHEN regexp_matches(publishedAt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(substr(publishedAt, 1, 4) AS INTEGER) END AS year,
       count(*) AS talks
FROM catalog GROUP BY 1
""")

SIMILAR_TALKS_BY_TAGS_SQL = with_catalog("""
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY similarity DESC, other_id) AS rank,
       other_id, shared, similarity
FROM (
  SELECT a._id, b._id AS other_id, len(list_intersect(a.s, b.s)) AS shared,
         len(list_intersect(a.s, b.s)) / len(list_distinct(list_concat(a.s, b.s))) AS similarity
  FROM (SELECT _id, list_distinct(tags) AS s FROM catalog WHERE len(tags) > 0) a
  JOIN (SELECT _id, list_distinct(tags) AS s FROM catalog WHERE len(tags) > 0) b
    ON a._id <> b._id AND len(list_intersect(a.s, b.s)) > 0)
QUALIFY rank <= 5
""")

WATCH_NEXT_COVERAGE_SQL = with_catalog("""
SELECT c._id, len(c.watch_next) AS entries,
       (SELECT count(*) FROM unnest(c.watch_next) AS u(e)
        WHERE e.watch_next_id IN (SELECT _id FROM catalog)) AS in_catalog,
       (SELECT count(DISTINCT e.watch_next_id) FROM unnest(c.watch_next) AS u(e)) AS distinct_targets
FROM catalog c WHERE c.watch_next IS NOT NULL
""")
