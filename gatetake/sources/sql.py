"""What the source queries return, stated in DuckDB SQL over the view `source_files`. Tests compare the two."""

SOURCE_GLOB_FILES_SQL = r"""
SELECT source, file_path, string_split(file_path, '/')[-1] AS file_name,
       if(content IS NULL, 'unreadable', 'ok') AS status, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM source_files
JOIN (VALUES ('orders', 'lake/orders/ORDERS_[^/]*'), ('tills', 'lake/[^/]*/[^/]*\.csv'),
             ('logs', 'logs/[^/]*\.log'), ('refunds', 'lake/refunds/[^/]*')) AS sources(source, pattern)
  ON regexp_full_match(file_path, pattern)
"""

SOURCE_HTTP_SNAPSHOT_SQL = r"""
WITH endpoints AS (SELECT * FROM source_files WHERE starts_with(file_path, 'https://')),
answered AS (
    SELECT file_path, octet_length(content) AS size_bytes, sha256(content) AS sha256,
           'feeds_' || strftime(modified_at, '%Y%m%d_%H%M%S') || CASE lower(trim(split_part(content_type, ';', 1)))
               WHEN 'application/json' THEN '.json' WHEN 'application/pdf' THEN '.pdf' WHEN 'text/csv' THEN '.csv'
               WHEN 'text/html' THEN '.html' WHEN 'text/plain' THEN '.txt' WHEN 'text/xml' THEN '.xml'
               ELSE coalesce(
                   nullif(regexp_extract(file_path, '^https://[^?#]*/[^/?#]+(\.[^./?#]+)([?#]|$)', 1), ''), '.bin')
           END AS file_name
    FROM endpoints
    WHERE http_status < 400 AND content IS NOT NULL
)
SELECT file_path AS url, if(file_name IS NULL, 'skipped', 'ok') AS status, file_name, size_bytes, sha256
FROM endpoints LEFT JOIN answered USING (file_path)
"""
