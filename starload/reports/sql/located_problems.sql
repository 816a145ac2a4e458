FROM {{described_facts}} WHERE open_date IS NOT NULL AND location_key <> -1 AND type <> 'Not Available'
