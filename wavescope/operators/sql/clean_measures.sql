-- DuckDB reference query over views survey_results, question_taxonomy and result_files.
SELECT CAST(SURVEYR AS INTEGER) AS SURVEYR, LEVEL1ID, LEVEL2ID, BYCOND, DEMCODE, QUESTION,
    NULLIF(answer1, 9999) AS answer1,
    NULLIF(answer2, 9999) AS answer2,
    NULLIF(answer3, 9999) AS answer3,
    NULLIF(answer4, 9999) AS answer4,
    NULLIF(answer5, 9999) AS answer5,
    NULLIF(answer6, 9999) AS answer6,
    NULLIF(answer7, 9999) AS answer7,
    NULLIF(POSITIVE, 9999) AS POSITIVE,
    NULLIF(NEUTRAL, 9999) AS NEUTRAL,
    NULLIF(NEGATIVE, 9999) AS NEGATIVE,
    NULLIF(AGREE, 9999) AS AGREE,
    NULLIF(SCORE5, 9999.0) AS SCORE5,
    NULLIF(SCORE100, 9999) AS SCORE100,
    NULLIF(ANSCOUNT, 9999) AS ANSCOUNT
FROM survey_results
