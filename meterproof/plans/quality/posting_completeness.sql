WITH waited AS (
    SELECT *, posted_at::DATE <= last_day(gas_day) + days_waited AS is_posted
    FROM (SELECT *, unnest([0, 7, 30, 90, 365]) AS days_waited FROM flows)
    WHERE gas_day IS NOT NULL
)
SELECT date_trunc('month', gas_day)::DATE AS month, days_waited, avg(is_posted::INT) AS row_share,
       sum(abs(scheduled) * is_posted::INT) / nullif(sum(abs(scheduled)), 0) AS volume_share
FROM waited
GROUP BY ALL
