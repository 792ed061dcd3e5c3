-- uses: checked_answers, mapping_links
WITH named AS (
    SELECT plant_code, try_cast(regexp_replace(body, '^\x{FEFF}', '') AS JSON) AS doc
    FROM series_payloads
    SEMI JOIN (FROM checked_answers WHERE fetch_id IS NULL AND has_entry) USING (plant_code)
    WHERE fetch_error IS NULL
), uses AS (
    SELECT DISTINCT is_plant, id, unnest(regexp_extract_all(lower(name), '\pL+')) AS word
    FROM (SELECT true AS is_plant, plant_code AS id, doc ->> '$.series[0].name' AS name
          FROM named WHERE json_type(doc, '$.series[0].name') = 'VARCHAR'
          UNION ALL
          SELECT false, location_id, location_name FROM locations)
), weighted AS (
    SELECT *, ln((SELECT count(DISTINCT (is_plant, id)) FROM uses)
                 / count(*) OVER (PARTITION BY word)) AS weight
    FROM uses
), units AS (
    SELECT *, weight / nullif(sqrt(sum(weight ** 2) OVER (PARTITION BY is_plant, id)), 0) AS unit
    FROM weighted
), pairs AS (
    SELECT a.id AS plant_code, b.id AS location_id, sum(a.unit * b.unit) AS similarity
    FROM units a JOIN units b ON a.word = b.word AND a.is_plant AND NOT b.is_plant
    GROUP BY ALL
)
SELECT pairs.*, mapping_links.plant_code IS NOT NULL AS mapped
FROM pairs LEFT JOIN mapping_links USING (plant_code, location_id)
WHERE round(similarity, 9) >= 0.5
