live AS (
  SELECT DISTINCT CAST(id AS VARCHAR) AS room_id
  FROM (SELECT unnest(item_ids) AS id FROM cell_sweeps) s WHERE id IS NOT NULL)
