-- Each provider's side of the split.
SELECT DISTINCT npi, if(md5('42:' || npi)[:8] < '4ccccccd', 'valid', 'train') AS split
FROM claims
WHERE npi IS NOT NULL
