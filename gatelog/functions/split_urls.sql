-- The rows of a table `urls` with the pieces of their column `url`.
WITH cut AS (
    SELECT *,
        regexp_extract(
            url, '^([A-Za-z]+)://([^/?#]*)([^?#]*)(?:\?([^#]*))?',
            ['scheme', 'authority', 'path', 'query']
        ) AS u,
        string_split(u['authority'], '@')[-1] AS server,
        nullif(regexp_replace(server, ':[0-9]+$$', ''), '') AS url_host
    FROM urls
)
SELECT * EXCLUDE (url, u, server),
    if(url_host IS NULL, NULL, u.scheme) AS url_scheme,
    if(url_host IS NULL, NULL, nullif(regexp_extract(server, ':([0-9]+)$$', 1), '')) AS url_port,
    if(url_host IS NULL, NULL, nullif(u.path, '')) AS url_path,
    if(url_host IS NULL, NULL, nullif(u.query, '')) AS url_query,
    nullif(regexp_extract(url_path, '\.([^./]*)$$', 1), '') AS url_extension
FROM cut
