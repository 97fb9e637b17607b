-- DuckDB reference query over views survey_results, question_taxonomy and result_files.
SELECT * FROM survey_results
