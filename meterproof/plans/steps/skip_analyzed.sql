-- uses: distinct_plants, ledger_keys
SELECT plant_code FROM distinct_plants EXCEPT SELECT plant_code FROM ledger_keys
