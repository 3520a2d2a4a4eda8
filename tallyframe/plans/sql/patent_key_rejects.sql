SELECT patent, 'assignee' AS field, assignee AS raw_value FROM patents WHERE CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END IS NULL
UNION ALL
SELECT patent, 'nclass', nclass FROM patents WHERE CASE WHEN regexp_full_match(nclass, '[+-]?[0-9]+') THEN TRY_CAST(nclass AS INTEGER) END IS NULL
