SELECT field || '_before_1900' AS regle, count(*) AS lignes_concernees, 'nulled' AS action
FROM (UNPIVOT (SELECT COLUMNS('_date|date_') FROM typed_export) ON * INTO NAME field VALUE day)
WHERE year(day) < 1900
GROUP BY field
UNION ALL
SELECT field || '_after_extraction', count(*), 'nulled'
FROM (UNPIVOT (SELECT COLUMNS('opening_date|close_date') FROM floored_export) ON * INTO NAME field VALUE day)
WHERE day > DATE '2026-02-19'
GROUP BY field
UNION ALL
SELECT
    'age_out_of_range',
    count(*) FILTER ((DATE '2026-02-19' - date_of_birth) / 365.25 NOT BETWEEN 15 AND 100),
    'nulled'
FROM floored_export
UNION ALL
SELECT field, flagged, 'flagged'
FROM (
    UNPIVOT (SELECT count(nullif(COLUMNS('^flag_'), false)) FROM coherent_export)
    ON * INTO NAME field VALUE flagged
)
