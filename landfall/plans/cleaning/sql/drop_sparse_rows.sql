SELECT *
FROM (
    SELECT * REPLACE (
        if(isnan(cicid), NULL, cicid) AS cicid, if(isnan(i94yr), NULL, i94yr) AS i94yr,
        if(isnan(i94mon), NULL, i94mon) AS i94mon, if(isnan(i94cit), NULL, i94cit) AS i94cit,
        if(isnan(i94res), NULL, i94res) AS i94res, if(isnan(arrdate), NULL, arrdate) AS arrdate,
        if(isnan(i94mode), NULL, i94mode) AS i94mode, if(isnan(depdate), NULL, depdate) AS depdate,
        if(isnan(i94bir), NULL, i94bir) AS i94bir, if(isnan(i94visa), NULL, i94visa) AS i94visa,
        if(isnan("count"), NULL, "count") AS "count", if(isnan(biryear), NULL, biryear) AS biryear,
        if(isnan(admnum), NULL, admnum) AS admnum)
    FROM raw_immigration
)
WHERE list_count([cicid, i94yr, i94mon, i94cit, i94res, arrdate, i94mode, depdate, i94bir, i94visa,
                  "count", biryear, admnum])
    + list_count([i94port, i94addr, dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag,
                  dtaddto, gender, insnum, airline, fltno, visatype]) >= 5
