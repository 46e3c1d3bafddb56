-- Every raw record in the warehouse's columns and types.
SELECT
    try_cast(trunc(cicid) AS BIGINT) AS cicid,
    try_cast(trunc(i94yr) AS INT) AS i94yr,
    try_cast(trunc(i94mon) AS INT) AS i94mon,
    try_cast(trunc(i94cit) AS INT) AS i94cit,
    try_cast(trunc(i94res) AS INT) AS i94res,
    i94port,
    try_cast(trunc(arrdate) AS INT) AS arrdate,
    try_cast(trunc(i94mode) AS INT) AS i94mode,
    i94addr,
    try_cast(trunc(depdate) AS INT) AS depdate,
    try_cast(trunc(i94bir) AS INT) AS i94bir,
    try_cast(trunc(i94visa) AS INT) AS i94visa,
    try_cast(trunc("count") AS INT) AS "count",
    dtadfile, visapost, entdepa, entdepd, matflag,
    try_cast(trunc(biryear) AS INT) AS biryear,
    dtaddto, gender, airline,
    try_cast(trunc(admnum) AS BIGINT) AS admnum,
    fltno, visatype,
    CASE WHEN try_cast(trunc(raw.arrdate) AS INT) IS NOT NULL
        THEN try_cast((floor(raw.arrdate) - 3653) * 86400 AS BIGINT)
    END AS start_time
FROM arrivals AS raw
