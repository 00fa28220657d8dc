-- Default extract: five columns of every non-block row, repeats kept.
SELECT FILEID, STUSAB, LOGRECNO, YEAR, SUMLEV FROM area_counts WHERE SUMLEV IS NOT NULL AND SUMLEV <> '750'
