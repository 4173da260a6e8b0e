"""The call-trace reports restated in plain SQL (DuckDB dialect), as an independent check.

Each constant computes the same rows as the function of the same name in
``lakemask.plans.traces``, over the table ``call_traces``.  Times are UTC.
"""

_ATTEMPTS = "(SELECT DISTINCT * FROM call_traces)"

_FINAL = f"""(
  SELECT request_id, f.endpoint, f.method, f.status AS final_status, f.latency_ms AS final_latency_ms,
         f.error AS final_error, attempts, max_attempt, first_started_at, last_started_at
  FROM (SELECT request_id,
               arg_max({{'endpoint': endpoint, 'method': method, 'status': status,
                         'latency_ms': latency_ms, 'error': error}}, attempt * 1e12 + trace_id) AS f,
               count(DISTINCT attempt)::INT AS attempts, max(attempt)::INT AS max_attempt,
               min(started_at) AS first_started_at, max(started_at) AS last_started_at
        FROM {_ATTEMPTS} a GROUP BY request_id))"""

CALL_OUTCOMES_PER_ENDPOINT = f"""
WITH a AS {_ATTEMPTS}, f AS {_FINAL},
pa AS (SELECT endpoint, method, count(DISTINCT request_id) AS requests, count(*) AS attempts,
              count(*) FILTER (WHERE status IS NULL AND error IS NOT NULL) AS transport_errors
       FROM a GROUP BY endpoint, method),
pr AS (SELECT endpoint, method,
              count(*) FILTER (WHERE final_status BETWEEN 200 AND 299) AS ok_requests,
              count(*) FILTER (WHERE NOT coalesce(final_status BETWEEN 200 AND 299, false)
                               AND NOT (final_status IS NULL AND final_latency_ms IS NULL)) AS failed_requests,
              count(*) FILTER (WHERE final_status IS NULL AND final_latency_ms IS NULL) AS timed_out_requests,
              count(*) FILTER (WHERE max_attempt > 1) AS retried_requests
       FROM f GROUP BY endpoint, method)
SELECT pa.endpoint, pa.method, requests, attempts, coalesce(ok_requests, 0) AS ok_requests,
       coalesce(failed_requests, 0) AS failed_requests, coalesce(timed_out_requests, 0) AS timed_out_requests,
       coalesce(retried_requests, 0) AS retried_requests, transport_errors
FROM pa LEFT JOIN pr USING (endpoint, method)
"""

_SPAN = ("(epoch_us(last_started_at) - epoch_us(first_started_at)) // 1000"
         " + coalesce(final_latency_ms, 0)")

CALL_RETRY_CHAINS = f"""
SELECT request_id, endpoint, attempts, max_attempt, attempts < max_attempt AS gaps,
       first_started_at, last_started_at, {_SPAN} AS span_ms, final_status, final_error
FROM {_FINAL} f
"""

CALL_DEADLINE_BREACHES = f"""
SELECT request_id, endpoint, {_SPAN} AS span_ms, attempts,
       CASE WHEN final_status IS NULL AND final_latency_ms IS NULL THEN 'timeout' ELSE 'over_deadline' END AS reason
FROM {_FINAL} f
WHERE (final_status IS NULL AND final_latency_ms IS NULL) OR {_SPAN} > 120000
"""

CALL_HOURLY_THROUGHPUT = f"""
SELECT endpoint, date_trunc('hour', started_at AT TIME ZONE 'UTC') AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE attempt = 1) AS first_attempts,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok_attempts,
       count(*) FILTER (WHERE NOT coalesce(status BETWEEN 200 AND 299, false)) AS error_attempts,
       sum(request_bytes)::BIGINT AS bytes_sent, coalesce(sum(response_bytes), 0)::BIGINT AS bytes_received
FROM {_ATTEMPTS} a GROUP BY ALL
"""

CALL_ERROR_CLASSES = f"""
WITH c AS (SELECT *, CASE WHEN error IS NOT NULL THEN trim(split_part(error, ':', 1))
                          WHEN status IS NOT NULL AND status NOT BETWEEN 200 AND 299 THEN 'http_' || status
                     END AS class FROM {_ATTEMPTS} a)
SELECT endpoint, class, count(*) AS attempts, count(DISTINCT request_id) AS requests
FROM c WHERE class IS NOT NULL GROUP BY endpoint, class
"""

CALL_SLOWEST_ATTEMPTS_TOPK = f"""
SELECT endpoint, rank::INT AS rank, trace_id, request_id, latency_ms, doc_id FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY latency_ms DESC, trace_id) AS rank
  FROM {_ATTEMPTS} a WHERE latency_ms IS NOT NULL) WHERE rank <= 20
"""

CALL_HOT_DOCUMENTS_TOPK = f"""
SELECT endpoint, rank::INT AS rank, doc_id, requests, attempts FROM (
  SELECT endpoint, doc_id, count(DISTINCT request_id) AS requests, count(*) AS attempts,
         row_number() OVER (PARTITION BY endpoint ORDER BY count(DISTINCT request_id) DESC, doc_id) AS rank
  FROM {_ATTEMPTS} a WHERE doc_id IS NOT NULL GROUP BY endpoint, doc_id) WHERE rank <= 10
"""

CALL_PEAK_IN_FLIGHT = f"""
WITH iv AS (SELECT endpoint, task, epoch_us(started_at) AS s,
                   epoch_us(started_at) + coalesce(latency_ms, 120000) * 1000 AS e
            FROM {_ATTEMPTS} a),
live AS (SELECT * FROM iv WHERE e > s),
mins AS (SELECT DISTINCT endpoint, task, m FROM live,
         range(s // 60000000, (e - 1) // 60000000 + 1) r(m)),
instants AS (SELECT endpoint, task, s // 60000000 AS m, s AS t FROM live
             UNION SELECT endpoint, task, m, m * 60000000 AS t FROM mins)
SELECT i.endpoint, i.task, make_timestamp(i.m * 60000000) AS minute, max(n)::INT AS peak FROM (
  SELECT i.endpoint, i.task, i.m, i.t,
         (SELECT count(*) FROM live l WHERE l.endpoint IS NOT DISTINCT FROM i.endpoint
                                        AND l.task IS NOT DISTINCT FROM i.task
                                        AND l.s <= i.t AND i.t < l.e) AS n
  FROM instants i) i
GROUP BY i.endpoint, i.task, i.m
"""
