-- The pool with last year's rank as a number.
SELECT *, CASE
    WHEN regexp_full_match(last_year_rank, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(last_year_rank AS DOUBLE))
    THEN TRY_CAST(last_year_rank AS DOUBLE) END AS pool_rank
FROM programme_pool
