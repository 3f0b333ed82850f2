-- One pay-in and one pay-out method per orbit page: lowest preference tier, then lowest position.
WITH t AS (
  SELECT seq, direction, pos, label,
    CASE WHEN layout = 'summary' THEN
           CASE WHEN contains(label, 'Bank account') OR contains(label, 'Bank transfer') THEN 1
                WHEN contains(label, 'Instant bank transfer') THEN 2
                WHEN is_default THEN 3 END
         WHEN layout = 'form' THEN
           CASE WHEN contains(lower(label), 'bank') THEN 1 ELSE 2 END
    END AS tier
  FROM pay_methods)
SELECT seq, direction, arg_min(pos, (tier, pos)) AS pos, arg_min(label, (tier, pos)) AS label
FROM t WHERE tier IS NOT NULL
GROUP BY seq, direction
