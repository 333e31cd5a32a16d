SELECT min(listing_id) AS first_listing_id, school_code, school_name, province, city,
    is_capital, is_985, is_211, is_double_first, count(*) AS n_copies
FROM school_listings GROUP BY ALL
