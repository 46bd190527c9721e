WITH named AS (
    SELECT u.area_code, u.unit_id, u.name, p.ts, p.value FROM production p JOIN units u ON u.unit_id = p.unit_id),
columns AS (SELECT DISTINCT area_code, name, unit_id FROM named),
instants AS (SELECT DISTINCT area_code, ts FROM named),
fields AS (
    SELECT i.area_code, i.ts, c.name, c.unit_id,
           CASE WHEN isfinite(n.value) THEN CAST(n.value AS VARCHAR) ELSE '' END AS field
    FROM instants i JOIN columns c ON c.area_code = i.area_code
    LEFT JOIN named n ON n.area_code = i.area_code AND n.ts = i.ts AND n.unit_id = c.unit_id),
body AS (
    SELECT f.area_code, f.ts, string_agg(coalesce(f.field, ''), ',' ORDER BY f.name, f.unit_id) AS fields
    FROM fields f GROUP BY f.area_code, f.ts),
timed AS (
    SELECT b.*, timezone(a.time_zone, b.ts) AS wall,
           date_diff('minute', timezone('UTC', b.ts), timezone(a.time_zone, b.ts)) AS ahead
    FROM body b JOIN areas a ON a.area_code = b.area_code)
SELECT area_code, 1 AS line_no, 'TIME,' || string_agg(name, ',' ORDER BY name, unit_id) AS line FROM columns GROUP BY area_code
UNION ALL
SELECT area_code, CAST(1 + row_number() OVER (PARTITION BY area_code ORDER BY ts) AS INTEGER),
       strftime(wall, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN ahead < 0 THEN '-' ELSE '+' END || printf('%02d:%02d', abs(ahead) // 60, abs(ahead) % 60)
       || ',' || fields
FROM timed
