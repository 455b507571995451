-- Start and end as wall-clock timestamps, null when malformed.
SELECT ID, CASE WHEN regexp_full_match(substr(Start_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(Start_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS start_time, CASE WHEN regexp_full_match(substr(End_Time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(End_Time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS end_time FROM accidents
