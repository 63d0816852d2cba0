joined AS (
  SELECT c.*, r.agent_code, r.certificate_number,
         coalesce(r.certificate_number = '', false) OR coalesce(r.agent_code NOT IN (2, 3), false) AS uncertified
  FROM clean c LEFT JOIN agent_register r
    ON c.registration_number = r.registration_number AND c.agent_name = r.agent_name)
