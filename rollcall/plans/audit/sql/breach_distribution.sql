SELECT months_in_breach, count(*) AS num_operators, repeat('█', count(*)) AS histogram
FROM register_breachers
GROUP BY months_in_breach
