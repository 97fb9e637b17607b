-- DuckDB reference query over views survey_results, question_taxonomy and result_files.
SELECT DISTINCT SURVEYR FROM survey_results ORDER BY SURVEYR ASC NULLS LAST
