-- The surveys of a named major whose counts can be true.
SELECT * FROM graduate_surveys
WHERE major_name IS NOT NULL AND graduates > 0 AND employed >= 0 AND employed <= graduates
