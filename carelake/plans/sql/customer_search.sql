-- The first ten matches of each example term.
SELECT term, row_number() OVER (PARTITION BY term ORDER BY customer_id, account_id) AS position,
       customer_id, account_id, first_name, last_name, city, state, account_status
FROM customer_360, unnest(['mar', 'ØST', 'o''', '00042', '%', 'r_1']) terms(term)
WHERE contains(lower(customer_id), lower(term)) OR contains(lower(first_name), lower(term))
   OR contains(lower(last_name), lower(term))
QUALIFY position <= 10
