WITH final AS (FROM {{merged_winners}}),
segmented AS (SELECT {{creation_day}} AS segment, * FROM final WHERE created_at IS NOT NULL),
touched AS (
    SELECT segment FROM segmented WHERE from_change
    UNION
    SELECT {{creation_day}} FROM {{stored_winners}}
    WHERE created_at IS NOT NULL AND ticket_id IN (SELECT ticket_id FROM final WHERE from_change)
)
SELECT segment AS created_day, volume, res_p50, res_p90, sat_avg, segment IN (FROM touched) AS refreshed
FROM {{segment_statistics}}
