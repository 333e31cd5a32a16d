-- uses: latest_requests, request_matches
SELECT student_id, count(*) AS n_rows,
    '<html><head><title>Report</title></head><body><table border=''1''><tr><th>school_code</th>'
    || '<th>school_name</th><th>major_code</th><th>major_name</th><th>last_year_rank</th></tr>'
    || string_agg('<tr><td>' || array_to_string([
        replace(replace(replace(coalesce(cell, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
        FOR cell IN [school_code, school_name, major_code, major_name, last_year_rank]
    ], '</td><td>') || '</td></tr>', '' ORDER BY list_pos)
    || '</table></body></html>' AS html
FROM request_matches SEMI JOIN latest_requests USING (request_id) GROUP BY student_id
