SELECT school_name, attribute_name, count(DISTINCT [value]) AS n_values, count(*) AS n_listings,
    first(value ORDER BY track = 'physics', listing_id) AS kept_value,
    first(value ORDER BY frequency DESC, value NULLS LAST) AS common_value,
    max(frequency) AS n_common
FROM (
    SELECT *, count(*) OVER (PARTITION BY school_name, attribute_name, value) AS frequency
    FROM school_listings UNPIVOT INCLUDE NULLS (
        value FOR attribute_name IN (province, city, is_capital, is_985, is_211, is_double_first))
)
WHERE school_name IS NOT NULL
GROUP BY school_name, attribute_name HAVING n_values > 1
