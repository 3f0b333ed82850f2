-- Quote time text per capture: the run's earliest lumen capture for lumen, its own for orbit.
WITH firsts AS (
  SELECT run_id, min(captured_at) AS first_at FROM page_captures WHERE company_name = 'lumen' GROUP BY run_id)
SELECT c.seq,
  strftime(CASE WHEN c.company_name = 'lumen' THEN f.first_at ELSE c.captured_at END, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM page_captures c LEFT JOIN firsts f ON f.run_id = c.run_id
