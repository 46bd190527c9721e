SELECT a.name, max(p.ts) AS last_ts, arg_max_null(p.value, p.ts) AS value
FROM (SELECT DISTINCT focus_unit AS name FROM areas WHERE focus_unit IS NOT NULL) a
LEFT JOIN units u ON u.name = a.name
LEFT JOIN production p ON p.unit_id = u.unit_id
GROUP BY a.name
