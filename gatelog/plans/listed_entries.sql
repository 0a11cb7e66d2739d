-- The enriched files of the listing with their entry and its date.
SELECT *,
    run_dir || '/' || string_split(rel_path, '/')[1] AS entry,
    contains(entry, '_SUCCESS') OR contains(entry, 'null')
        OR contains(entry, 'No such file or directory') AS ignored,
    CAST(try_strptime(regexp_extract(entry, '\d\d-\d\d-\d{4}$$'), '%m-%d-%Y') AS DATE)
        AS folder_date
FROM file_listing
WHERE stage = 'enriched'
