usable AS (
  SELECT fetch_id, fetched_at, payload AS j,
         TRY_CAST(json_extract_string(payload, '$.item.itemId') AS BIGINT) AS iid
  FROM room_payloads
  WHERE http_status = 200 AND json_valid(payload)),
fields AS (
  SELECT fetch_id, fetched_at, CAST(iid AS VARCHAR) AS room_id,
         '직방' AS platform,
         json_extract_string(j, '$.item.serviceType') AS service_type,
         json_extract_string(j, '$.item.title') AS title,
         json_extract_string(j, '$.item.floor.floor') AS floor,
         TRY_CAST(json_extract_string(j, '$.item.area."전용면적M2"') AS DOUBLE) AS area,
         TRY_CAST(json_extract_string(j, '$.item.price.deposit') AS BIGINT) AS deposit,
         TRY_CAST(json_extract_string(j, '$.item.price.rent') AS BIGINT) AS rent,
         TRY_CAST(json_extract_string(j, '$.item.manageCost.amount') AS DOUBLE) AS maintenance_fee,
         CASE WHEN json_exists(j, '$.item.jibunAddress') THEN json_extract_string(j, '$.item.jibunAddress')
              ELSE json_extract_string(j, '$.item.addressOrigin.localText') END AS address,
         TRY_CAST(json_extract_string(j, '$.item.location.lat') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(j, '$.item.location.lng') AS DOUBLE) AS longitude,
         json_extract_string(j, '$.item.roomDirection') AS direction,
         TRY_CAST(json_extract_string(j, '$.agent.agentUserNo') AS BIGINT) AS agent_user_no,
         'https://rooms-a.example.net/share/' || CASE json_extract_string(j, '$.item.serviceType')
             WHEN '원룸' THEN 'oneroom' WHEN '빌라' THEN 'villa' WHEN '오피스텔' THEN 'officetel' END
           || '/' || CAST(iid AS VARCHAR) AS property_link,
         json_extract_string(j, '$.item.imageThumbnail') || '?w=400&h=300&q=70&a=1' AS image_link,
         json_extract_string(j, '$.item.roomType') AS room_type,
         json_extract_string(j, '$.item.description') AS description,
         TRY_CAST(json_extract_string(j, '$.item.updatedAt') AS TIMESTAMP) AS update_at,
         json_extract_string(j, '$.item.status') AS item_status
  FROM usable WHERE iid IS NOT NULL),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY room_id
      ORDER BY update_at DESC NULLS LAST, fetched_at DESC, fetch_id DESC) AS rn
    FROM fields) t WHERE rn = 1),
agents AS (
  SELECT * FROM (
    SELECT user_no, agent_regid, agent_name AS agency, user_name,
           row_number() OVER (PARTITION BY user_no ORDER BY fetched_at DESC, agent_regid DESC NULLS LAST,
             agent_name DESC NULLS LAST, user_name DESC NULLS LAST) AS rn
    FROM agent_profiles WHERE user_no IS NOT NULL) t WHERE rn = 1),
fresh_all AS (
  SELECT n.room_id, n.platform, n.service_type, n.title, n.floor, n.area, n.deposit, n.rent,
         n.maintenance_fee, n.address, n.latitude, n.longitude, n.direction,
         a.agent_regid AS registration_number, a.agency AS agency_name, a.user_name AS agent_name,
         n.property_link, n.image_link, n.room_type, n.description, n.update_at, n.item_status
  FROM newest n LEFT JOIN agents a ON n.agent_user_no = a.user_no),
fresh_open AS (
  SELECT room_id, platform, service_type, title, floor, area, deposit, rent, maintenance_fee,
         address, latitude, longitude, direction, registration_number, agency_name, agent_name,
         property_link, image_link, room_type, description, update_at
  FROM fresh_all
  WHERE item_status = 'open' AND room_type IN ('원룸', '분리형원룸', '오픈형원룸', '투룸', '복층형원룸'))
