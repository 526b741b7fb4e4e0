WITH sides AS (
    SELECT threshold, months_in_breach, months_in_breach >= threshold AS flagged,
           avg(months_in_breach) OVER (PARTITION BY threshold, months_in_breach >= threshold) AS mean
    FROM (
        SELECT months_in_breach, unnest(generate_series(2, greatest_count)) AS threshold
        FROM (SELECT *, max(months_in_breach) OVER () AS greatest_count FROM register_breachers)
    )
),
splits AS (
    SELECT threshold::INTEGER AS threshold, count(*) FILTER (NOT flagged) AS operators_below,
           count(*) FILTER (flagged) AS operators_flagged, sum((months_in_breach - mean) ** 2) AS spread,
           NOT bool_or(months_in_breach = threshold) AS in_gap
    FROM sides
    GROUP BY threshold
)
SELECT *, row_number() OVER (ORDER BY round(spread, 7), threshold) = 1 AS is_best FROM splits
