-- uses: elements
WITH titles AS (SELECT DISTINCT json_extract_string(el, '$.id') AS room_id,
                                json_extract_string(el, '$.priceTitle') AS price_title FROM elements),
SELECT * FROM (
  SELECT room_id, price_title,
    CASE WHEN contains(price_title, '/') THEN
      coalesce(list_sum(list_transform(regexp_extract_all(split_part(price_title, '/', 1) || '만', '([0-9]+)억', 1), lambda x: TRY_CAST(x AS BIGINT))), 0) * 10000
      + coalesce(list_sum(list_transform(regexp_extract_all(split_part(price_title, '/', 1) || '만', '([0-9]+)만', 1), lambda x: TRY_CAST(x AS BIGINT))), 0)
    END AS deposit,
    CASE WHEN contains(price_title, '/') THEN TRY_CAST(substr(price_title, instr(price_title, '/') + 1) AS BIGINT) END AS rent
  FROM titles) t
