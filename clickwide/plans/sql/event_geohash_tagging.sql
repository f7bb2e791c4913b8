-- Every event with its forward geohash and the reversed row key.
WITH coded AS (
  SELECT *, CASE WHEN lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lng) THEN
      list_sum([((least(CAST(floor(lng / (180.0 / 4096)) AS BIGINT) + 4096, 8191) >> i) & 1) << (2 * i) FOR i IN range(13)])
      + list_sum([((least(CAST(floor(lat / (180.0 / 4096)) AS BIGINT) + 2048, 4095) >> i) & 1) << (2 * i + 1) FOR i IN range(12)])
    END AS code FROM mall_events
), tagged AS (
  SELECT *, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((code & 31) + 1 AS INTEGER), 1) AS geohash FROM coded
)
SELECT username, session_id, eventTime, lat, lng, geohash, reverse(geohash) AS geo_rowkey FROM tagged
