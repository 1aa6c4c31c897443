-- Surrogate keys are the loader's choice and are left out.
SELECT branch_code, first(lib_zone ORDER BY uses DESC, lib_zone) AS zone
FROM (
    SELECT regexp_replace(branch, '\.0$', '') AS branch_code, lib_zone, count(lib_zone) AS uses
    FROM staging_build
    GROUP BY ALL
)
WHERE branch_code != ''
GROUP BY branch_code
