WITH src AS (
  SELECT string_split(value, ',')[1] AS raw_make FROM listing_lines
  WHERE NOT starts_with(value, 'make') AND len(string_split(value, ',')) >= 12
), per AS (
  SELECT raw_make, count(*) AS n FROM src GROUP BY raw_make
)
SELECT replace(lower(regexp_replace(raw_make, '^\s+|\s+$', '', 'g')), '-', ' ') AS canonical,
       list_sort(list(raw_make)) AS spellings, sum(n) AS n_lines
FROM per
GROUP BY 1
HAVING count(*) >= 2
