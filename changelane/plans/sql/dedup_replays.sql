-- dedup_replays: the raw interview log with one row per numeric offset, latest update wins.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY try_cast(_offset AS BIGINT)
    ORDER BY try_cast(_updated_micros AS BIGINT) DESC) AS _rn
  FROM interviews) WHERE _rn = 1
