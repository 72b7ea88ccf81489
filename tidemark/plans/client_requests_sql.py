"""DuckDB reference queries for the ``client_requests`` jobs."""

METRIC_LISTING = """
FROM (
    SELECT metric AS label, metric, dimensions, NULL AS asset FROM metric_catalog WHERE metric_scope = 'market'
    UNION ALL
    SELECT asset || '_' || metric, metric, dimensions, asset FROM coin_universe, metric_catalog
    WHERE metric_scope = 'coin'
)
QUALIFY row_number() OVER (PARTITION BY label ORDER BY asset NULLS FIRST) = 1
"""

METRIC_REQUESTS_VALIDATE = f"""
WITH declared AS ({METRIC_LISTING}),
mentions AS (
    SELECT request_id, group_by, metric, dimensions
    FROM (SELECT *, unnest(metrics) AS label FROM metric_requests) LEFT JOIN declared USING (label)
),
faults AS (
    SELECT request_id FROM (SELECT *, unnest(group_by) AS dimension FROM mentions)
    WHERE (list_contains(dimensions, dimension)
           OR list_contains(dimensions, regexp_replace(dimension, '(?s)^(.*)__.*', '\\1'))) IS NOT TRUE
),
counted AS (
    SELECT *, (SELECT count(*) FROM faults f WHERE f.request_id = r.request_id) AS invalid,
           (SELECT count(*) FROM mentions m WHERE m.request_id = r.request_id AND metric IS NULL) AS unknown
    FROM metric_requests r
)
SELECT request_id, CASE WHEN len(metrics) > 0 AND invalid = 0 THEN 'CREATED' ELSE 'ERROR' END AS status,
       CAST(invalid AS INTEGER) AS invalid_pairs, CAST(counted.unknown AS INTEGER) AS unknown_metrics,
       TRY_CAST(trunc(row_limit) AS BIGINT) AS row_limit
FROM counted
"""

METRIC_REQUEST_ERRORS = f"""
WITH declared AS ({METRIC_LISTING}),
mentions AS (SELECT *, unnest(metrics) AS label, generate_subscripts(metrics, 1) AS metric_no FROM metric_requests),
pairs AS (SELECT *, unnest(group_by) AS dimension, generate_subscripts(group_by, 1) AS dimension_no FROM mentions)
SELECT request_id, CAST(metric_no AS INTEGER) AS metric_no, CAST(dimension_no AS INTEGER) AS dimension_no,
       label AS metric, dimension, if(declared.metric IS NULL, 'unknown_metric', 'invalid_dimension') AS reason,
       coalesce(dimensions, []) AS valid_dimensions
FROM pairs LEFT JOIN declared USING (label)
WHERE (list_contains(dimensions, dimension)
       OR list_contains(dimensions, regexp_replace(dimension, '(?s)^(.*)__.*', '\\1'))) IS NOT TRUE
UNION ALL
SELECT request_id, 0, 0, NULL, NULL, 'no_metrics', NULL FROM metric_requests WHERE coalesce(len(metrics), 0) = 0
"""
