-- uses: merged, serving
WITH leveled AS (
  SELECT *,
    CASE WHEN floor IS NULL THEN '기타'
         WHEN contains(floor, '옥탑') THEN '옥탑'
         WHEN contains(floor, '반지') THEN '반지하'
         WHEN contains(floor, '저') OR contains(floor, '중') OR contains(floor, '고') THEN '기타'
         ELSE CASE
           WHEN TRY_CAST(CASE WHEN suffix(floor, '층') THEN replace(floor, '층', '') ELSE floor END AS INTEGER) BETWEEN 1 AND 2 THEN '저'
           WHEN TRY_CAST(CASE WHEN suffix(floor, '층') THEN replace(floor, '층', '') ELSE floor END AS INTEGER) BETWEEN 3 AND 14 THEN '중'
           WHEN TRY_CAST(CASE WHEN suffix(floor, '층') THEN replace(floor, '층', '') ELSE floor END AS INTEGER) >= 15 THEN '고'
         END END AS floor_level,
    CASE
      WHEN contains(address, '강남구') THEN '강남구' WHEN contains(address, '강동구') THEN '강동구'
      WHEN contains(address, '강북구') THEN '강북구' WHEN contains(address, '강서구') THEN '강서구'
      WHEN contains(address, '관악구') THEN '관악구' WHEN contains(address, '광진구') THEN '광진구'
      WHEN contains(address, '구로구') THEN '구로구' WHEN contains(address, '금천구') THEN '금천구'
      WHEN contains(address, '노원구') THEN '노원구' WHEN contains(address, '도봉구') THEN '도봉구'
      WHEN contains(address, '동대문구') THEN '동대문구' WHEN contains(address, '동작구') THEN '동작구'
      WHEN contains(address, '마포구') THEN '마포구' WHEN contains(address, '서대문구') THEN '서대문구'
      WHEN contains(address, '서초구') THEN '서초구' WHEN contains(address, '성동구') THEN '성동구'
      WHEN contains(address, '성북구') THEN '성북구' WHEN contains(address, '송파구') THEN '송파구'
      WHEN contains(address, '양천구') THEN '양천구' WHEN contains(address, '영등포구') THEN '영등포구'
      WHEN contains(address, '용산구') THEN '용산구' WHEN contains(address, '은평구') THEN '은평구'
      WHEN contains(address, '종로구') THEN '종로구' WHEN contains(address, '중구') THEN '중구'
      WHEN contains(address, '중랑구') THEN '중랑구' ELSE '기타' END AS district,
    CAST((CASE WHEN subway_count >= 1 THEN 1 ELSE 0 END) + (CASE WHEN store_count >= 1 THEN 1 ELSE 0 END)
       + (CASE WHEN cafe_count >= 1 THEN 1 ELSE 0 END) + (CASE WHEN market_count >= 1 THEN 1 ELSE 0 END)
       + (CASE WHEN restaurant_count >= 1 THEN 1 ELSE 0 END) + (CASE WHEN hospital_count >= 1 THEN 1 ELSE 0 END)
       AS SMALLINT) AS facility_count
  FROM serving)
SELECT room_id, floor_level, area, deposit, rent, maintenance_fee, district, direction, facility_count
FROM leveled
WHERE floor_level IS NOT NULL AND floor_level <> '기타' AND district <> '기타'
