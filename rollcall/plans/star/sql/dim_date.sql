SELECT DISTINCT (year(month_start) * 100 + month(month_start))::INTEGER AS date_key, claim_month,
       year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month_num,
       strftime(month_start, '%b') AS month_name, 'Q' || quarter(month_start) AS quarter
FROM read_claims
WHERE month_start IS NOT NULL
