SELECT school_name, province,
    CASE WHEN is_capital = '是' THEN city || '（省会）' ELSE city END AS city,
    concat_ws(',', CASE WHEN is_985 = '是' THEN '985' END, CASE WHEN is_211 = '是' THEN '211' END,
        CASE WHEN is_double_first = '是' THEN '双一流' END) AS school_level
FROM school_listings
QUALIFY row_number() OVER (PARTITION BY school_name ORDER BY track = 'physics', listing_id) = 1
