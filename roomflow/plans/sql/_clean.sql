districted AS (
  SELECT *, CASE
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
    WHEN contains(address, '중랑구') THEN '중랑구' ELSE '기타' END AS district
  FROM merged),
clean AS (
  SELECT room_id, floor, area, deposit, rent, maintenance_fee, district, latitude, longitude,
         registration_number, agency_name, agent_name, subway_count, store_count, cafe_count,
         market_count, restaurant_count, hospital_count
  FROM districted WHERE district <> '기타')
