WITH RECURSIVE dead AS (
    SELECT lenient_path
    FROM requests
    GROUP BY lenient_path
    HAVING bool_or(status = 404) AND NOT bool_or(status BETWEEN 200 AND 399)
),
probes AS MATERIALIZED (
    SELECT DISTINCT remote_addr, lenient_path AS path
    FROM requests
    JOIN dead USING (lenient_path)
    WHERE remote_addr IS NOT NULL
),
-- Each step passes the labels that have just fallen on to the addresses that share a path.
labels (remote_addr, group_addr) USING KEY (remote_addr) AS (
    SELECT DISTINCT remote_addr, remote_addr FROM probes
    UNION ALL
    SELECT remote_addr, min(offer)
    FROM (SELECT path, min(group_addr) AS offer FROM labels NATURAL JOIN probes GROUP BY path)
    JOIN probes USING (path)
    JOIN recurring.labels AS known USING (remote_addr)
    WHERE offer < known.group_addr
    GROUP BY remote_addr
)
SELECT
    remote_addr,
    count(*) AS dead_paths,
    group_addr,
    count(*) OVER (PARTITION BY group_addr) AS group_size
FROM probes
JOIN labels USING (remote_addr)
GROUP BY remote_addr, group_addr
