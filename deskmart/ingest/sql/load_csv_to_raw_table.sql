SELECT * EXCLUDE file_name FROM $loaded_records
