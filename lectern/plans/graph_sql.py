"""Reference SQL (DuckDB dialect) for the graph jobs, used by the tests.

The two-hop query here enumerates every path, which is fine for test-sized
tables; the Spark job prunes instead.
"""

from lectern.plans.catalog_sql import leading_integer_sql

RELATED_DEGREES_SQL = """
WITH o AS (SELECT internalId AS node, count(*) AS out_rows, count(DISTINCT relatedId) AS out_targets
           FROM related_videos WHERE internalId IS NOT NULL GROUP BY 1),
     i AS (SELECT relatedId AS node, count(*) AS in_rows, count(DISTINCT internalId) AS in_sources
           FROM related_videos WHERE relatedId IS NOT NULL GROUP BY 1)
SELECT coalesce(o.node, i.node) AS node, coalesce(out_rows, 0) AS out_rows,
       coalesce(in_rows, 0) AS in_rows, coalesce(out_targets, 0) AS out_targets,
       coalesce(in_sources, 0) AS in_sources
FROM o FULL JOIN i ON o.node = i.node
"""

RECIPROCAL_RELATED_PAIRS_SQL = """
WITH c AS (SELECT internalId AS a, relatedId AS b, count(*) AS n FROM related_videos
           WHERE internalId IS NOT NULL AND relatedId IS NOT NULL AND internalId <> relatedId
           GROUP BY 1, 2)
SELECT x.a AS node_a, x.b AS node_b, x.n AS a_to_b_rows, y.n AS b_to_a_rows
FROM c x JOIN c y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
"""

TWO_HOP_WATCH_NEXT_SQL = f"""
WITH e AS (SELECT DISTINCT internalId AS s, relatedId AS t FROM related_videos
           WHERE internalId IS NOT NULL AND relatedId IS NOT NULL),
v AS (SELECT relatedId AS node, max({leading_integer_sql('viewedCount')}) AS view_count
      FROM related_videos WHERE relatedId IS NOT NULL GROUP BY 1),
p AS (SELECT e1.s AS source, e2.t AS target, count(DISTINCT e1.t) AS middles
      FROM e e1 JOIN e e2 ON e1.t = e2.s
      WHERE e2.t <> e1.s
        AND NOT EXISTS (SELECT 1 FROM e d WHERE d.s = e1.s AND d.t = e2.t)
      GROUP BY 1, 2)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY v.view_count DESC NULLS LAST, target)
         AS rank, target, middles, v.view_count
FROM p LEFT JOIN v ON v.node = p.target
QUALIFY rank <= 5
"""
