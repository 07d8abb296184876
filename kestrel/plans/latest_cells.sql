-- Newest version of every cell; ties by the greatest value, null lowest.
SELECT row_key, family, qualifier, version, value
FROM cells
QUALIFY row_number() OVER (
    PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC NULLS LAST) = 1
