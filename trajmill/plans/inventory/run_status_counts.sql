-- uses: system_input_check pending_systems
SELECT target, job, count(hit) AS n_found,
       count(hit) FILTER (attempted IS NULL) AS n_finished,
       count(hit) FILTER (attempted IS NOT NULL AND NOT ready) AS n_blocked,
       count(hit) FILTER (attempted AND ready) AS n_failed,
       count(hit) FILTER (NOT attempted AND ready) AS n_waiting
FROM (SELECT DISTINCT target, unnest(['binding_energy', 'hbonds', 'landscape']) AS job FROM campaign_targets)
LEFT JOIN system_input_check USING (target, job)
LEFT JOIN pending_systems USING (target, hit, job)
GROUP BY ALL
