-- Cells added, stale or changed between a fresh build and the loaded table.
WITH new AS (
  WITH flat AS (
    WITH leaves AS (
      SELECT l.id AS leaf_id, l.areaname AS leaf_name, p3.id AS district_id, p2.id AS city_id, p1.id AS province_id,
             p3.areaname AS region, p2.areaname AS city, p1.areaname AS province,
             l.bd09_lat AS lat, l.bd09_lng AS lng
      FROM areas l
      JOIN areas p3 ON l.parentid = p3.id
      JOIN areas p2 ON p3.parentid = p2.id
      JOIN areas p1 ON p2.parentid = p1.id
      WHERE l.level = 4 AND l.bd09_lat IS NOT NULL AND l.bd09_lng IS NOT NULL
    ), cells AS (
      SELECT *,
        CASE WHEN lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lng) THEN
          list_sum([((least(CAST(floor(lng / (180.0 / 4096)) AS BIGINT) + 4096, 8191) >> i) & 1) << (2 * i) FOR i IN range(13)])
          + list_sum([((least(CAST(floor(lat / (180.0 / 4096)) AS BIGINT) + 2048, 4095) >> i) & 1) << (2 * i + 1) FOR i IN range(12)])
        END AS code
      FROM leaves
    )
    SELECT leaf_id, leaf_name, district_id, city_id, province_id, region, city, province,
      reverse(substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1)
           || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1)
           || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1)
           || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1)
           || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((code & 31) + 1 AS INTEGER), 1)) AS geohash
    FROM cells
  ), ranked AS (
    SELECT geohash, province, city, region,
           row_number() OVER (PARTITION BY geohash ORDER BY province ASC NULLS FIRST, city ASC NULLS FIRST,
                              region ASC NULLS FIRST) AS rn
    FROM flat WHERE geohash IS NOT NULL
  )
  SELECT geohash, province, city, coalesce(region, '') AS region
  FROM ranked
  WHERE rn = 1 AND province IS NOT NULL AND trim(province, ' ') <> '' AND city IS NOT NULL AND trim(city, ' ') <> ''
), old AS (SELECT geohash, f.province AS province, f.city AS city, f.region AS region FROM geo_area_dim)
SELECT coalesce(o.geohash, n.geohash) AS geohash,
       CASE WHEN o.geohash IS NULL THEN 'added' WHEN n.geohash IS NULL THEN 'stale' ELSE 'changed' END AS change,
       o.province AS old_province, o.city AS old_city, o.region AS old_region,
       n.province AS new_province, n.city AS new_city, n.region AS new_region
FROM old o FULL OUTER JOIN new n ON o.geohash = n.geohash
WHERE o.geohash IS NULL OR n.geohash IS NULL OR o.province IS DISTINCT FROM n.province
   OR o.city IS DISTINCT FROM n.city OR o.region IS DISTINCT FROM n.region
