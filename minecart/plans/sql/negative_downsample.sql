SELECT sample_id, label, CASE WHEN label = 1 THEN 1.0 ELSE 10.0 END AS weight
FROM samples
WHERE split = 'train' AND label IS NOT NULL
  AND (label = 1 OR (label = 0 AND CAST(('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 1000 < 100))
