"""DuckDB reference queries for the citation reports."""

EDGES_SQL = """
SELECT DISTINCT try_cast(split_part(line, ',', 1) AS BIGINT) AS citing,
                try_cast(split_part(line, ',', 2) AS BIGINT) AS cited
FROM citation_lines
WHERE regexp_full_match(line, '[1-9][0-9]{0,17},[1-9][0-9]{0,17}') AND citing <> cited
"""

_GRAPH_CTES = f"""
edges AS MATERIALIZED ({EDGES_SQL}),
patents AS MATERIALIZED (
    SELECT patent, sum(is_cited)::BIGINT AS citing_count,
           sum(1 - is_cited)::BIGINT AS reference_count
    FROM (SELECT unnest([citing, cited]) AS patent, unnest([0, 1]) AS is_cited FROM edges)
    GROUP BY patent
)
"""

MOST_CITED_SQL = f"""
WITH {_GRAPH_CTES}
SELECT (row_number() OVER (ORDER BY citing_count DESC, patent))::INTEGER AS place, *
FROM patents
WHERE citing_count > 0
QUALIFY place <= 100
"""

CITING_COUNT_HISTOGRAM_SQL = f"""
WITH {_GRAPH_CTES}
SELECT citing_count, count(*) AS patent_count,
       (sum(count(*)) OVER (ORDER BY citing_count DESC))::BIGINT AS at_least_count
FROM patents
GROUP BY citing_count
"""

COCITED_PAIRS_SQL = f"""
WITH {_GRAPH_CTES},
pairs AS (
    SELECT a.cited AS patent_a, b.cited AS patent_b, count(*) AS shared_count
    FROM edges a JOIN edges b ON a.citing = b.citing AND a.cited < b.cited
    GROUP BY patent_a, patent_b
    HAVING count(*) >= 2
)
SELECT pairs.*, shared_count / (a.citing_count + b.citing_count - shared_count) AS overlap
FROM pairs JOIN patents a ON a.patent = patent_a JOIN patents b ON b.patent = patent_b
"""

TWO_HOP_REACH_SQL = f"""
WITH {_GRAPH_CTES},
second_hand AS (
    SELECT DISTINCT far.citing, near.cited, 1 AS in_two
    FROM edges near JOIN edges far ON far.cited = near.citing AND far.citing <> near.cited
)
SELECT cited AS patent, count(in_one) AS direct_count, count(*) - count(in_one) AS indirect_count,
       count(in_one + in_two) AS both_count
FROM (SELECT *, 1 AS in_one FROM edges) FULL JOIN second_hand USING (citing, cited)
GROUP BY cited
"""

DESCENDANTS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTES},
lineage(root, patent, generation) USING KEY (root, patent) AS (
    SELECT patent, patent, 0
    FROM (SELECT * FROM patents WHERE citing_count > 0 ORDER BY citing_count DESC, patent LIMIT 3)
    UNION ALL
    SELECT DISTINCT root, citing, generation + 1
    FROM lineage JOIN edges ON cited = patent
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.lineage seen WHERE seen.root = lineage.root AND seen.patent = citing
    )
)
SELECT * FROM lineage
"""

CHAIN_DEPTH_SQL = f"""
WITH RECURSIVE {_GRAPH_CTES},
chains(patent, depth, ancestor) AS (
    SELECT patent, 0, patent FROM patents
    UNION ALL
    SELECT citing, max(depth) + 1, min(ancestor)
    FROM chains JOIN edges ON cited = patent AND cited < citing
    GROUP BY citing
)
SELECT patent, max(depth) AS depth, min(ancestor) AS oldest_ancestor FROM chains GROUP BY patent
"""

PAGE_RANK_SQL = f"""
WITH RECURSIVE {_GRAPH_CTES},
ranks(iteration, patent, reference_count, score) AS (
    SELECT 0, patent, reference_count, 1 / count(*) OVER () FROM patents
    UNION ALL
    SELECT iteration + 1, patent, reference_count,
           0.85 * coalesce(received, 0)
           + (0.15 + 0.85 * sum(if(reference_count = 0, score, 0)) OVER ()) / count(*) OVER ()
    FROM ranks LEFT JOIN (
        SELECT cited, sum(score / reference_count) AS received
        FROM ranks JOIN edges ON citing = patent
        GROUP BY cited
    ) ON cited = patent
    WHERE iteration < 20
)
SELECT patent, score FROM ranks WHERE iteration = 20
"""

HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {_GRAPH_CTES},
flows AS (
    SELECT 0 AS parity, citing AS sender, cited AS receiver FROM edges
    UNION ALL SELECT 1, cited, citing FROM edges
),
scores(half_step, patent, score) AS (
    SELECT 0, patent, 1::DOUBLE FROM patents
    UNION ALL
    SELECT half_step + 1, receiver, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN flows ON sender = patent AND parity = half_step % 2
    WHERE half_step < 20
    GROUP BY half_step, receiver
)
SELECT patent, sum(if(half_step = 19, score, 0)) AS authority,
       sum(if(half_step = 20, score, 0)) AS hub
FROM scores
GROUP BY patent
"""

COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTES},
links AS (SELECT unnest([citing, cited]) AS near, unnest([cited, citing]) AS far FROM edges),
labels(patent, component) USING KEY (patent) AS (
    SELECT patent, patent FROM patents
    UNION ALL
    SELECT far, min(labels.component)
    FROM labels JOIN links ON near = labels.patent JOIN recurring.labels known ON known.patent = far
    WHERE labels.component < known.component
    GROUP BY far
)
SELECT patent, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""
