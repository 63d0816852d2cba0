elements AS (
  SELECT snapshot_date, page, fetched_at, e.pos AS pos, e.el AS el
  FROM (SELECT DISTINCT snapshot_date, page, fetched_at, body FROM feed_b_pages) p,
       LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.result.roomList')), 0) AS BIGINT))) AS pos) r,
       LATERAL (SELECT r.pos AS pos, json_extract(body, '$.result.roomList[' || r.pos || ']') AS el) e
  WHERE json_extract_string(e.el, '$.id') IS NOT NULL)
