-- uses: checked_answers
SELECT plant_code, period,
       try_strptime(regexp_extract(period, '^\d{6}'), '%Y%m')::DATE AS month
FROM (SELECT plant_code, unnest(periods) AS period FROM checked_answers WHERE fetch_id IS NULL)
