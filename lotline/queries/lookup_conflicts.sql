SELECT value, count(*) AS n_docs, list(_id ORDER BY _id) AS ids, list(price ORDER BY _id) AS prices,
       count(DISTINCT price) AS distinct_prices
FROM bonus_prices WHERE type = 'drive_unit' AND value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
