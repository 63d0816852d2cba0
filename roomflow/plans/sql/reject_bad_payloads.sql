SELECT fetch_id, item_id, reason FROM (
  SELECT fetch_id, item_id,
    CASE WHEN http_status <> 200 THEN 'http'
         WHEN payload IS NULL OR trim(payload) = '' THEN 'empty'
         WHEN NOT json_valid(payload)
           OR TRY_CAST(json_extract_string(payload, '$.item.itemId') AS BIGINT) IS NULL THEN 'malformed'
         WHEN TRY_CAST(json_extract_string(payload, '$.item.itemId') AS BIGINT) <> item_id THEN 'mismatch'
    END AS reason
  FROM room_payloads) t
WHERE reason IS NOT NULL
