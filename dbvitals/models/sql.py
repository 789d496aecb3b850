"""DuckDB reference query that tests use to verify the table growth forecast."""

from dbvitals.functions.sql import AS_OF, latest_snapshot_sql

FORECAST_TABLE_GROWTH = f"""
WITH points AS (
    SELECT DISTINCT instance_id, relid, total_bytes,
           (epoch_us(captured_at) - epoch_us({AS_OF})) / 86400e6 AS day_no
    FROM table_stats),
fits AS (
    SELECT instance_id, relid, count(*)::INT AS snapshots, regr_slope(total_bytes, day_no) AS slope,
           avg(total_bytes) AS mean_bytes, avg(day_no) AS mean_day
    FROM points GROUP BY instance_id, relid HAVING count(*) >= 3)
SELECT instance_id, relid, relname, snapshots, total_bytes AS current_bytes, slope AS bytes_per_day,
       greatest(mean_bytes + slope * (30 - mean_day), 0) AS forecast_bytes
FROM {latest_snapshot_sql("table_stats")} JOIN fits USING (instance_id, relid)
"""
