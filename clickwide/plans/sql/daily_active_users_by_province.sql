-- Daily events and distinct members per GPS province.
WITH wide AS (
  WITH users AS (
    WITH state AS (
      WITH keyed AS (
        SELECT CASE WHEN op = 'd' THEN "before".id ELSE "after".id END AS mid, seq, op, "after"
        FROM member_changes
      ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY mid ORDER BY seq DESC) AS rn FROM keyed WHERE mid IS NOT NULL
      )
      SELECT "after".id AS id, "after".username AS username, "after".phone AS phone, "after".status AS status,
             "after".create_time AS create_time, "after".gender AS gender, "after".birthday AS birthday,
             "after".province AS province, "after".city AS city, "after".job AS job, "after".source_type AS source_type,
             seq AS last_seq, op AS last_op
      FROM ranked WHERE rn = 1 AND op <> 'd'
    ), ranked AS (
      SELECT *, row_number() OVER (PARTITION BY username ORDER BY last_seq DESC, id DESC) AS rn
      FROM state WHERE username IS NOT NULL
    )
    SELECT username, id, phone, status, create_time, gender, birthday, province, city, job, source_type
    FROM ranked WHERE rn = 1
  ), geo AS (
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
    ), fresh AS (
      SELECT geohash, province, city, coalesce(region, '') AS region
      FROM ranked
      WHERE rn = 1 AND province IS NOT NULL AND trim(province, ' ') <> '' AND city IS NOT NULL AND trim(city, ' ') <> ''
    )
    SELECT * FROM fresh
    UNION ALL
    SELECT g.geohash, g.f.province, g.f.city, g.f.region
    FROM geo_area_dim g WHERE g.geohash NOT IN (SELECT geohash FROM fresh)
  ), pages AS (
    SELECT url_prefix, pt, sv FROM (
      SELECT url_prefix, f.pt AS pt, f.sv AS sv,
             row_number() OVER (PARTITION BY url_prefix ORDER BY f.pt IS NULL, f.pt NULLS FIRST, f.sv NULLS FIRST) AS rn
      FROM page_catalog) p WHERE rn = 1
  ), coded AS (
    SELECT *, CASE WHEN lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lng) THEN
        list_sum([((least(CAST(floor(lng / (180.0 / 4096)) AS BIGINT) + 4096, 8191) >> i) & 1) << (2 * i) FOR i IN range(13)])
        + list_sum([((least(CAST(floor(lat / (180.0 / 4096)) AS BIGINT) + 2048, 4095) >> i) & 1) << (2 * i + 1) FOR i IN range(12)])
      END AS code,
           nullif(regexp_extract(properties['url'], '(?s)^.*/'), '') AS page_key
    FROM mall_events
  ), ev AS (
    SELECT *, reverse(substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1)
         || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1)
         || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1)
         || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1)
         || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((code & 31) + 1 AS INTEGER), 1)) AS geo_key FROM coded
  )
  SELECT u.id AS user_id, ev.username, ev.session_id, ev.eventId AS event_id, ev.eventTime AS event_time, ev.lat, ev.lng,
         ev.release_channel, ev.device_type, ev.properties,
         u.phone AS register_phone, u.status AS user_status, u.create_time AS register_time, u.gender AS register_gender,
         u.birthday AS register_birthday, u.province AS register_province, u.city AS register_city, u.job AS register_job,
         u.source_type AS register_source_type,
         g.province AS gps_province, g.city AS gps_city, g.region AS gps_region,
         p.pt AS page_type, p.sv AS page_service
  FROM ev
  LEFT JOIN users u ON ev.username = u.username
  LEFT JOIN geo g ON ev.geo_key = g.geohash
  LEFT JOIN pages p ON ev.page_key = p.url_prefix
)
SELECT (DATE '1970-01-01' + CAST(floor(event_time / 86400000) AS INTEGER)) AS dt, gps_province, count(*) AS events, count(DISTINCT user_id) AS active_users
FROM wide WHERE event_time IS NOT NULL GROUP BY ALL
