-- Defects of the area tree, one row per (area, problem).
SELECT a.id, a.level, 'orphan' AS problem FROM areas a
WHERE a.parentid IS NULL OR (a.parentid <> 0 AND NOT EXISTS (SELECT 1 FROM areas p WHERE p.id = a.parentid))
UNION ALL
SELECT a.id, a.level, 'level_gap' FROM areas a JOIN areas p ON p.id = a.parentid WHERE p.level IS DISTINCT FROM a.level - 1
UNION ALL
SELECT id, level, 'blank_name' FROM areas WHERE areaname IS NULL OR trim(areaname, ' ') = ''
UNION ALL
SELECT id, level, 'missing_coordinates' FROM areas WHERE level IN (4, 5) AND (bd09_lat IS NULL OR bd09_lng IS NULL)
