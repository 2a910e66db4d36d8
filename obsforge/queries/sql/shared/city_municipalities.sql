-- uses: responses
WITH records AS (
    SELECT retrieved_at, file_path, json_transform(unnest(json_extract(doc, '$.features[*].attributes')),
        '{"MPIO_CDPMP": "VARCHAR", "MPIO_CNMBRE": "VARCHAR", "DPTO_CCDGO": "VARCHAR",
          "DPTO_CNMBRE": "VARCHAR", "MPIO_NANO": "BIGINT"}') AS a
    FROM responses WHERE source_name = 'municipalities' AND is_intact AND NOT is_error
), well_formed AS (
    SELECT * FROM records
    QUALIFY count(DISTINCT a.MPIO_CDPMP) OVER (PARTITION BY file_path)
        = count(a.MPIO_CDPMP) OVER (PARTITION BY file_path)
)
SELECT city, municipality_code, file_path IS NOT NULL AS is_found, a.MPIO_CNMBRE AS municipality_name,
    a.DPTO_CCDGO AS department_code, a.DPTO_CNMBRE AS department_name, a.MPIO_NANO AS divipola_year
FROM cities LEFT JOIN well_formed ON a.MPIO_CDPMP = municipality_code
QUALIFY row_number() OVER (PARTITION BY city ORDER BY retrieved_at DESC, file_path DESC) = 1
