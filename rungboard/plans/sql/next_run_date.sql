SELECT greatest((SELECT max(export_date) FROM raw_matches), (SELECT max(version) FROM ratings)) + 1
           AS run_date
