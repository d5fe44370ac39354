SELECT courier_id, arg_min(courier_name, arrival_id) AS stored_name, arg_max(courier_name, arrival_id) AS latest_name,
       count(*) FILTER (is_change) AS name_changes, arg_max(fetched_at, arrival_id) FILTER (is_change) AS changed_at
FROM (SELECT *, courier_name != lag(courier_name) OVER (PARTITION BY courier_id ORDER BY arrival_id) AS is_change
    FROM courier_versions)
GROUP BY courier_id HAVING stored_name != latest_name
