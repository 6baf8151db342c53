WITH listed AS (
    SELECT 'product' AS kind, product AS name FROM products
    UNION ALL
    SELECT 'location', location FROM sites
),
unlisted AS (
    SELECT kind, name, count(*) AS row_count
    FROM (UNPIVOT menu_days ON product, location INTO NAME kind VALUE name)
    ANTI JOIN listed USING (kind, name)
    GROUP BY kind, name
)
SELECT unlisted.kind, unlisted.name, min(listed.name) AS listed_as, row_count
FROM unlisted
LEFT JOIN listed ON listed.kind = unlisted.kind
    AND regexp_replace(lower(listed.name), '[\s\pZ]', '', 'g')
        = regexp_replace(lower(unlisted.name), '[\s\pZ]', '', 'g')
GROUP BY ALL
