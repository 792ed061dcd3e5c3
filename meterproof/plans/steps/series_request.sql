-- uses: mapping_links
SELECT DISTINCT plant_code, 'ELEC.PLANT.CONS_TOT.' || plant_code || '-NG-ALL.M' AS series_id
FROM mapping_links
