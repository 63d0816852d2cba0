firsts AS (
  SELECT * FROM (
    SELECT snapshot_date, json_extract_string(el, '$.id') AS room_id, el,
           row_number() OVER (PARTITION BY snapshot_date, json_extract_string(el, '$.id')
                              ORDER BY page, pos, fetched_at) AS rn
    FROM elements) t WHERE rn = 1),
cols AS (
  SELECT snapshot_date, room_id,
         json_extract_string(el, '$.priceTitle') AS price_title,
         json_extract_string(el, '$.roomDesc') AS room_desc,
         json_extract_string(el, '$.roomTypeName') AS service_type,
         json_extract_string(el, '$.roomTitle') AS title,
         TRY_CAST(json_extract_string(el, '$.randomLocation.lat') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(el, '$.randomLocation.lng') AS DOUBLE) AS longitude,
         json_extract_string(el, '$.imgUrlList[0]') AS image_link
  FROM firsts),
parsed_pages AS (
  SELECT snapshot_date, room_id, '다방' AS platform, service_type, title,
    regexp_replace(string_split(room_desc, ',')[1], '^\s+|\s+$', '', 'g') AS floor,
    CASE WHEN len(string_split(room_desc, ',')) >= 2
      THEN TRY_CAST(replace(trim(string_split(room_desc, ',')[2]), 'm²', '') AS DOUBLE) END AS area,
    CASE WHEN contains(price_title, '/') THEN
      coalesce(list_sum(list_transform(regexp_extract_all(split_part(price_title, '/', 1) || '만', '([0-9]+)억', 1), lambda x: TRY_CAST(x AS BIGINT))), 0) * 10000
      + coalesce(list_sum(list_transform(regexp_extract_all(split_part(price_title, '/', 1) || '만', '([0-9]+)만', 1), lambda x: TRY_CAST(x AS BIGINT))), 0)
    END AS deposit,
    CASE WHEN contains(price_title, '/') THEN TRY_CAST(substr(price_title, instr(price_title, '/') + 1) AS BIGINT) END AS rent,
    CAST(CASE WHEN len(string_split(room_desc, ',')) >= 3
           AND regexp_extract(string_split(room_desc, ',')[3], '[0-9]+', 0) <> ''
      THEN CAST(regexp_extract(string_split(room_desc, ',')[3], '[0-9]+', 0) AS BIGINT) ELSE 0 END AS DOUBLE) AS maintenance_fee,
    latitude, longitude,
    'https://rooms-b.example.net/room/' || room_id AS property_link,
    image_link
  FROM cols)
