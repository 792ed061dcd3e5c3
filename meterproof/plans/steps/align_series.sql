-- uses: aligned_months
SELECT plant_code, month, reported, measured FROM aligned_months
