"""Reference SQL (DuckDB dialect) for the landing reports that SQL can state."""

CSV_DETECT_DELIMITER_SQL = """WITH f AS (
  SELECT file_path,
         CAST(length(line) - length(replace(line, ';', '')) AS INTEGER) AS semicolons,
         CAST(length(line) - length(replace(line, ',', '')) AS INTEGER) AS commas
  FROM landing_files WHERE line_no = 1
)
SELECT file_path, semicolons, commas, CASE WHEN semicolons > commas THEN ';' ELSE ',' END AS delimiter FROM f"""

RAW_FILE_MANIFEST_SQL = """
SELECT file_path, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes, count(*) AS lines
FROM landing_files GROUP BY file_path"""

TRUNCATION_CHECK_SQL = """
SELECT file_path, count(*) FILTER (WHERE line_no > 1) AS data_rows,
       count(*) FILTER (WHERE line_no > 1) = 1048575 AS truncated
FROM landing_files GROUP BY file_path"""
