-- The raw proxy lines that are records, with their values by name.
WITH records AS MATERIALIZED (SELECT * FROM ($classified_lines) WHERE kind = 'record')
SELECT *, $named_values FROM records
