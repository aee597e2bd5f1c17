-- The same for the delivered files, which stand in for the extract here.
WITH energy_raw AS $csv_ingest SELECT * FROM $accepted_by_source
