-- One row per staged file: layer segment, NDJSON suffix and line count.
SELECT file_path, split_part(file_path, '/', 7) AS layer, ends_with(file_path, '.ndjson') AS is_ndjson,
       count(*) AS line_count
FROM feature_lines
GROUP BY file_path
