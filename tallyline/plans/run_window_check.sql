-- Every run request with its dates parsed and whether it can run.
WITH checked AS (
  SELECT window_id,
         CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date
  FROM run_windows
)
SELECT window_id, start_date, end_date, coalesce(start_date <= end_date, false) AS valid
FROM checked
