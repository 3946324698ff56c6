WITH statistics AS (
    SELECT segment, unnest(['avg', 'p50', 'P75', 'p90']) AS statistic,
        round_even(round(unnest([res_avg, res_p50, res_p75, res_p90]) * 1e6, 3), 0)::bigint AS micros
    FROM {{offline_metrics_run}}
), units AS (
    SELECT *, abs(micros) // 86400000000 AS days, abs(micros) % 86400000000 AS rest,
        rtrim(rtrim(printf('%d.%06d', rest // 1000000 % 60, rest % 1000000), '0'), '.') AS seconds_text
    FROM statistics
)
SELECT segment, statistic,
    if(micros = 0, 'PT0S', concat(
        if(micros < 0, '-P', 'P'), nullif(days // 365, 0) || 'Y', nullif(days % 365, 0) || 'D',
        if(rest > 0, 'T', ''), nullif(rest // 3600000000, 0) || 'H', nullif(rest // 60000000 % 60, 0) || 'M',
        nullif(seconds_text, '0') || 'S'
    )) AS duration_text,
    micros / 1e6 AS seconds
FROM units
