-- Snapshots left by their readers 7 days before 2024-03-29 or earlier that still have files.
WITH last AS (SELECT dataset, snapshot, max(switch_id) AS switch_id FROM snapshot_switches GROUP BY ALL),
retired AS (SELECT l.dataset, l.snapshot,
                   (SELECT arg_min(s.switched_at, s.switch_id) FROM snapshot_switches s
                    WHERE s.dataset = l.dataset AND s.switch_id > l.switch_id) AS retired_at FROM last l)
SELECT r.dataset, r.snapshot, r.retired_at, count(*) AS n_files, CAST(sum(f.size_bytes) AS BIGINT) AS total_bytes
FROM retired r JOIN snapshot_files f ON split_part(f.path, '/', 2) = r.dataset AND split_part(f.path, '/', 3) = r.snapshot
     AND f.path LIKE 'published/%/%/%'
WHERE r.retired_at <= TIMESTAMP '2024-03-22 00:00:00' GROUP BY ALL
