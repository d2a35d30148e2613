SELECT value, _id, price, n_docs FROM (
  SELECT value, _id, price, count(*) OVER (PARTITION BY value) AS n_docs,
         row_number() OVER (PARTITION BY value ORDER BY _id) AS rn
  FROM bonus_prices WHERE type = 'drive_unit' AND value IS NOT NULL)
WHERE rn = 1
