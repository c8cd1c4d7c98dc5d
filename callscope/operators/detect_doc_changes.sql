-- New, deleted, updated and unchanged markdown paths between the first and second scan of the knowledge base.
WITH md AS (SELECT DISTINCT * FROM kb_files
            WHERE file_path LIKE '%.md' AND lower(string_split(file_path, '/')[-1]) NOT IN ('readme.md', 'changelog.md', 'license.md')),
o AS (SELECT file_path, arg_max(sha256(content), modified_at) AS h FROM md WHERE scan_id = 1 GROUP BY 1),
n AS (SELECT file_path, arg_max(sha256(content), modified_at) AS h FROM md WHERE scan_id = 2 GROUP BY 1)
SELECT coalesce(o.file_path, n.file_path) AS file_path,
       CASE WHEN o.h IS NULL THEN 'new' WHEN n.h IS NULL THEN 'deleted' WHEN o.h <> n.h THEN 'updated' ELSE 'unchanged' END AS change
FROM o FULL JOIN n ON o.file_path = n.file_path
