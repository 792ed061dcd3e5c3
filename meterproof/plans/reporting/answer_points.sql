-- The monthly points of every usable answer.
-- uses: checked_answers
SELECT fetch_id, fetched_at, plant_code, periods[place] AS period,
       strptime(periods[place][:6], '%Y%m')::DATE AS month, amounts[place] AS reported,
       (len(periods) - place + 1)::INT AS pos
FROM (SELECT *, generate_subscripts(periods, 1) AS place FROM checked_answers WHERE problem IS NULL)
