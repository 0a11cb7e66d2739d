-- The store, with each day of `requests` replaced by the rollup of those requests.
SELECT * FROM ($rollup_of_requests)
UNION ALL BY NAME
SELECT * FROM rollup_store ANTI JOIN requests USING (event_date)
