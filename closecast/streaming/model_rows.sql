-- The model table as it is stored.
SELECT * EXCLUDE (row_no) FROM model_table
