-- Per normalized change reason: changes, increases, decreases and mean percentage change.
SELECT coalesce(lower(trim(change_reason)), 'unknown') AS reason, count(*) AS changes,
       count(*) FILTER (WHERE new_price > old_price) AS increases,
       count(*) FILTER (WHERE new_price < old_price) AS decreases,
       avg(CASE WHEN old_price <> 0
                THEN CAST(new_price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100 END) AS avg_change_pct
FROM price_changes
GROUP BY 1
