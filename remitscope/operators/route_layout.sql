-- Layout of each orbit capture by its final address: summary, then form, else unknown.
SELECT seq,
  CASE WHEN contains(final_url, 'start') THEN 'summary'
       WHEN contains(final_url, 'estimate-details') THEN 'form'
       ELSE 'unknown' END AS layout
FROM page_captures WHERE company_name = 'orbit'
