-- DuckDB reference query over views survey_results, question_taxonomy and result_files.
SELECT SURVEYR, LEVEL1ID, LEVEL2ID, LEVEL3ID, BYCOND, DEMCODE, QUESTION, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT *, count(*) AS c FROM survey_results GROUP BY ALL)
GROUP BY SURVEYR, LEVEL1ID, LEVEL2ID, LEVEL3ID, BYCOND, DEMCODE, QUESTION
HAVING sum(c) > 1
