WITH v AS (
    SELECT a.table_name, a.version, a.load_tag, a.committed_ts IS NOT NULL AS committed,
           (SELECT max(p.version) FROM dimension_versions p
            WHERE p.table_name = a.table_name AND p.version < a.version AND p.committed_ts IS NOT NULL) AS previous
    FROM dimension_versions a
), k AS (SELECT DISTINCT table_name, version, row_key FROM dimension_version_keys)
SELECT table_name, version, load_tag, committed,
       (SELECT count(*) FROM dimension_version_keys d WHERE d.table_name = v.table_name AND d.version = v.version) AS rows,
       (SELECT count(*) FROM k WHERE k.table_name = v.table_name AND k.version = v.version) AS keys,
       (SELECT count(*) FROM k WHERE k.table_name = v.table_name AND k.version = v.version AND NOT EXISTS (
           SELECT 1 FROM k o WHERE o.table_name = v.table_name AND o.version = v.previous AND o.row_key = k.row_key)) AS keys_added,
       (SELECT count(*) FROM k WHERE k.table_name = v.table_name AND k.version = v.previous AND NOT EXISTS (
           SELECT 1 FROM k o WHERE o.table_name = v.table_name AND o.version = v.version AND o.row_key = k.row_key)) AS keys_removed
FROM v
