SELECT server_id, 'histogram' AS chart, bin AS point, bin_lo AS x, n::DOUBLE AS y
FROM histograms WHERE scope <> 'all'
UNION ALL
SELECT server_id, 'density', grid_idx, x, scaled FROM densities WHERE scope <> 'all'
UNION ALL
SELECT server_id, 'weekday', day_of_week, day_of_week, count(*) FROM entries GROUP BY ALL
