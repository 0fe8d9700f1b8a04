"""Reference SQL (DuckDB dialect) for the circuits jobs, over the raw ``circuits`` table."""


CIRCUITS_QUARANTINE = """
WITH rows AS (SELECT *, count(*) AS n_copies FROM circuits GROUP BY ALL),
conflicts AS (SELECT circuit_id FROM rows WHERE circuit_id IS NOT NULL GROUP BY circuit_id HAVING count(*) > 1),
reasons AS (
  SELECT r.*, unnest([
    CASE WHEN circuit_id IS NULL THEN 'null_id' END,
    CASE WHEN lat IS NULL OR lat < -90 OR lat > 90 THEN 'bad_latitude' END,
    CASE WHEN lng IS NULL OR lng < -180 OR lng > 180 THEN 'bad_longitude' END,
    CASE WHEN circuit_id IN (SELECT circuit_id FROM conflicts) THEN 'conflicting_id' END
  ]) AS reason
  FROM rows r
)
SELECT circuit_id, circuit_ref, name, location, country, lat, lng, alt, url, reason, n_copies
FROM reasons WHERE reason IS NOT NULL
"""
