-- DuckDB reference query over views survey_results, question_taxonomy and result_files.
SELECT SURVEYR, LEVEL1ID, BYCOND, QUESTION, TITLE_E, INDICATORID, INDICATORENG, SUBINDICATORID, SUBINDICATORENG
FROM question_taxonomy WHERE LEVEL1ID = '00' AND BYCOND IS NULL
