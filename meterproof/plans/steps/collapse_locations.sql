-- uses: monthly_by_plant
SELECT plant_code, month, total_volume AS measured FROM monthly_by_plant
