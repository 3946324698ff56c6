WITH measured AS (FROM {{change_winners}})
SELECT segment, volume, res_avg, res_p90, sat_avg, sat_p50 FROM {{sentiment_statistics}}
