-- uses: cleaned_arrivals
SELECT
    *,
    CASE WHEN start_time BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '9999-12-31')
        THEN DATE '1970-01-01' + (start_time // 86400)::INT
    END AS arrival_date,
    CASE WHEN depdate BETWEEN DATE '0001-01-01' - DATE '1960-01-01' AND DATE '9999-12-31' - DATE '1960-01-01'
        THEN DATE '1960-01-01' + depdate
    END AS departure_date,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND dtadfile[1:4] <> '0000'
        THEN try_cast(dtadfile[1:4] || '-' || dtadfile[5:6] || '-' || dtadfile[7:8] AS DATE)
    END AS filed_date,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') AND dtaddto[5:8] <> '0000'
        THEN try_cast(dtaddto[5:8] || '-' || dtaddto[1:2] || '-' || dtaddto[3:4] AS DATE)
    END AS admitted_until
FROM cleaned_arrivals
