-- DuckDB reference query over views survey_results, question_taxonomy and result_files.
WITH lines AS (
  SELECT DISTINCT file_name, line_no, received_at::TIMESTAMP AS received_at, line FROM result_files
),
no_cr AS (
  SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t1 FROM lines
),
normal AS (
  SELECT file_name, line_no, received_at, line,
         CASE WHEN starts_with(t1, chr(65279)) THEN substr(t1, 2) ELSE t1 END AS text
  FROM no_cr
),
kept AS (
  SELECT * FROM normal
  WHERE NOT regexp_full_match(text, '\s*') AND text <> 'SURVEYR,LEVEL1ID,LEVEL2ID,LEVEL3ID,BYCOND,DEMCODE,DESCRIP_E,QUESTION,TITLE_E,TITLE_F,answer1,answer2,answer3,answer4,answer5,answer6,answer7,POSITIVE,NEUTRAL,NEGATIVE,AGREE,SCORE5,SCORE100,ANSCOUNT,DEPT_E'
),
split AS (
  SELECT *,
    regexp_full_match(text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*') AS grammar_ok,
    list_transform(regexp_extract_all(',' || text, ',("([^"]|"")*"|[^,"]*)', 1),
      lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')
    ) AS fields
  FROM kept
),
classified AS (
  SELECT *,
    CASE WHEN NOT grammar_ok THEN 'bad_quote'
         WHEN len(fields) <> 25 THEN 'field_count'
         WHEN NOT ((fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS INTEGER) IS NOT NULL)) AND (fields[2] IS NULL OR (regexp_full_match(fields[2], '[+-]?[0-9]+') AND TRY_CAST(fields[2] AS INTEGER) IS NOT NULL)) AND (fields[3] IS NULL OR (regexp_full_match(fields[3], '[+-]?[0-9]+') AND TRY_CAST(fields[3] AS INTEGER) IS NOT NULL)) AND (fields[4] IS NULL OR (regexp_full_match(fields[4], '[+-]?[0-9]+') AND TRY_CAST(fields[4] AS INTEGER) IS NOT NULL)) AND (fields[6] IS NULL OR (regexp_full_match(fields[6], '[+-]?[0-9]+') AND TRY_CAST(fields[6] AS BIGINT) IS NOT NULL)) AND (fields[11] IS NULL OR (regexp_full_match(fields[11], '[+-]?[0-9]+') AND TRY_CAST(fields[11] AS INTEGER) IS NOT NULL)) AND (fields[12] IS NULL OR (regexp_full_match(fields[12], '[+-]?[0-9]+') AND TRY_CAST(fields[12] AS INTEGER) IS NOT NULL)) AND (fields[13] IS NULL OR (regexp_full_match(fields[13], '[+-]?[0-9]+') AND TRY_CAST(fields[13] AS INTEGER) IS NOT NULL)) AND (fields[14] IS NULL OR (regexp_full_match(fields[14], '[+-]?[0-9]+') AND TRY_CAST(fields[14] AS INTEGER) IS NOT NULL)) AND (fields[15] IS NULL OR (regexp_full_match(fields[15], '[+-]?[0-9]+') AND TRY_CAST(fields[15] AS INTEGER) IS NOT NULL)) AND (fields[16] IS NULL OR (regexp_full_match(fields[16], '[+-]?[0-9]+') AND TRY_CAST(fields[16] AS INTEGER) IS NOT NULL)) AND (fields[17] IS NULL OR (regexp_full_match(fields[17], '[+-]?[0-9]+') AND TRY_CAST(fields[17] AS INTEGER) IS NOT NULL)) AND (fields[18] IS NULL OR (regexp_full_match(fields[18], '[+-]?[0-9]+') AND TRY_CAST(fields[18] AS INTEGER) IS NOT NULL)) AND (fields[19] IS NULL OR (regexp_full_match(fields[19], '[+-]?[0-9]+') AND TRY_CAST(fields[19] AS INTEGER) IS NOT NULL)) AND (fields[20] IS NULL OR (regexp_full_match(fields[20], '[+-]?[0-9]+') AND TRY_CAST(fields[20] AS INTEGER) IS NOT NULL)) AND (fields[21] IS NULL OR (regexp_full_match(fields[21], '[+-]?[0-9]+') AND TRY_CAST(fields[21] AS INTEGER) IS NOT NULL)) AND (fields[22] IS NULL OR regexp_full_match(fields[22], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AND (fields[23] IS NULL OR (regexp_full_match(fields[23], '[+-]?[0-9]+') AND TRY_CAST(fields[23] AS INTEGER) IS NOT NULL)) AND (fields[24] IS NULL OR (regexp_full_match(fields[24], '[+-]?[0-9]+') AND TRY_CAST(fields[24] AS INTEGER) IS NOT NULL))) THEN 'bad_number'
    END AS reason
  FROM split
),
feed AS (
  SELECT file_name, line_no, received_at,
  CAST(fields[1] AS INTEGER) AS SURVEYR,
  CAST(fields[2] AS INTEGER) AS LEVEL1ID,
  CAST(fields[3] AS INTEGER) AS LEVEL2ID,
  CAST(fields[4] AS INTEGER) AS LEVEL3ID,
  fields[5] AS BYCOND,
  CAST(fields[6] AS BIGINT) AS DEMCODE,
  fields[7] AS DESCRIP_E,
  fields[8] AS QUESTION,
  fields[9] AS TITLE_E,
  fields[10] AS TITLE_F,
  CAST(fields[11] AS INTEGER) AS answer1,
  CAST(fields[12] AS INTEGER) AS answer2,
  CAST(fields[13] AS INTEGER) AS answer3,
  CAST(fields[14] AS INTEGER) AS answer4,
  CAST(fields[15] AS INTEGER) AS answer5,
  CAST(fields[16] AS INTEGER) AS answer6,
  CAST(fields[17] AS INTEGER) AS answer7,
  CAST(fields[18] AS INTEGER) AS POSITIVE,
  CAST(fields[19] AS INTEGER) AS NEUTRAL,
  CAST(fields[20] AS INTEGER) AS NEGATIVE,
  CAST(fields[21] AS INTEGER) AS AGREE,
  CAST(fields[22] AS DOUBLE) AS SCORE5,
  CAST(fields[23] AS INTEGER) AS SCORE100,
  CAST(fields[24] AS INTEGER) AS ANSCOUNT,
  fields[25] AS DEPT_E
  FROM classified WHERE reason IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SURVEYR, LEVEL1ID, LEVEL2ID, LEVEL3ID, BYCOND, DEMCODE, QUESTION
                               ORDER BY received_at DESC, line_no DESC, file_name DESC) AS r
  FROM feed
),
winners AS (SELECT SURVEYR, LEVEL1ID, LEVEL2ID, LEVEL3ID, BYCOND, DEMCODE, DESCRIP_E, QUESTION, TITLE_E, TITLE_F, answer1, answer2, answer3, answer4, answer5, answer6, answer7, POSITIVE, NEUTRAL, NEGATIVE, AGREE, SCORE5, SCORE100, ANSCOUNT, DEPT_E FROM ranked WHERE r = 1)
SELECT s.SURVEYR, s.LEVEL1ID, s.LEVEL2ID, s.LEVEL3ID, s.BYCOND, s.DEMCODE, s.DESCRIP_E, s.QUESTION, s.TITLE_E, s.TITLE_F, s.answer1, s.answer2, s.answer3, s.answer4, s.answer5, s.answer6, s.answer7, s.POSITIVE, s.NEUTRAL, s.NEGATIVE, s.AGREE, s.SCORE5, s.SCORE100, s.ANSCOUNT, s.DEPT_E FROM survey_results s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE s.SURVEYR IS NOT DISTINCT FROM w.SURVEYR AND s.LEVEL1ID IS NOT DISTINCT FROM w.LEVEL1ID AND s.LEVEL2ID IS NOT DISTINCT FROM w.LEVEL2ID AND s.LEVEL3ID IS NOT DISTINCT FROM w.LEVEL3ID AND s.BYCOND IS NOT DISTINCT FROM w.BYCOND AND s.DEMCODE IS NOT DISTINCT FROM w.DEMCODE AND s.QUESTION IS NOT DISTINCT FROM w.QUESTION)
UNION ALL
SELECT * FROM winners
