-- DuckDB reference query over views survey_results, question_taxonomy and result_files.
SELECT SURVEYR, QUESTION, SCORE100 FROM survey_results WHERE LEVEL1ID = 0 AND LEVEL2ID = 0 AND BYCOND IS NULL
