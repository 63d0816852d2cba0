-- uses: elements
WITH descs AS (SELECT DISTINCT json_extract_string(el, '$.id') AS room_id,
                               json_extract_string(el, '$.roomDesc') AS room_desc FROM elements)
SELECT room_id, room_desc,
  regexp_replace(string_split(room_desc, ',')[1], '^\s+|\s+$', '', 'g') AS floor,
  CASE WHEN len(string_split(room_desc, ',')) >= 2
    THEN TRY_CAST(replace(trim(string_split(room_desc, ',')[2]), 'm²', '') AS DOUBLE) END AS area,
  CASE WHEN len(string_split(room_desc, ',')) >= 3
         AND regexp_extract(string_split(room_desc, ',')[3], '[0-9]+', 0) <> ''
    THEN CAST(regexp_extract(string_split(room_desc, ',')[3], '[0-9]+', 0) AS BIGINT) ELSE 0 END AS maintenance_fee
FROM descs
