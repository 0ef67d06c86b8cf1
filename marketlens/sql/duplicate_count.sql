SELECT (SELECT count(*) FROM complete) - (SELECT count(*) FROM deduped) AS duplicates
