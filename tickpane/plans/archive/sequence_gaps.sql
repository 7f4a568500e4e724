SELECT market, fsym, tsym,
       lag(ccseq) OVER (PARTITION BY market, fsym, tsym ORDER BY ccseq) + 1 AS first_missing,
       ccseq - 1 AS last_missing,
       ccseq - first_missing AS missing
FROM (SELECT DISTINCT market, fsym, tsym, ccseq FROM instrument_trades WHERE ccseq >= 0)
QUALIFY missing > 0
