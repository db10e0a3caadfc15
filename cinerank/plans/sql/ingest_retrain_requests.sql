WITH r AS (SELECT DISTINCT request_id, requested_at, body FROM retrain_requests),
j AS (SELECT request_id, requested_at, CASE WHEN coalesce(json_valid(body), false) THEN body END AS doc FROM r),
t AS (
  SELECT request_id, requested_at, doc,
         json_type(doc) = 'OBJECT' AS is_object,
         json_type(doc, '$.rank') AS rank_t, json_type(doc, '$.seed') AS seed_t,
         json_type(doc, '$.num_iterations') AS iter_t, json_type(doc, '$.reg') AS reg_t
  FROM j
),
v AS (
  SELECT request_id, requested_at, doc,
         coalesce(is_object
           AND rank_t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(doc ->> '$.rank' AS BIGINT) BETWEEN 1 AND 2147483647
           AND iter_t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(doc ->> '$.num_iterations' AS BIGINT) BETWEEN 1 AND 2147483647
           AND seed_t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(doc ->> '$.seed' AS BIGINT) IS NOT NULL
           AND reg_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(doc ->> '$.reg' AS DOUBLE) >= 0, false) AS valid
  FROM t
)
SELECT request_id, requested_at, valid,
       CASE WHEN valid THEN (doc ->> '$.rank')::INT END AS rank,
       CASE WHEN valid THEN (doc ->> '$.seed')::BIGINT END AS seed,
       CASE WHEN valid THEN (doc ->> '$.num_iterations')::INT END AS num_iterations,
       CASE WHEN valid THEN (doc ->> '$.reg')::DOUBLE END AS reg
FROM v
