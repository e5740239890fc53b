-- First clean pick of each place per trip, in click order, at most eight.
WITH parsed AS (
    SELECT pick_id, trip_id, pick_order, osm_id, name,
           regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS lon_t,
           regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS lat_t
    FROM stop_picks
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(lon_t AS DOUBLE) END AS lon,
           CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(lat_t AS DOUBLE) END AS lat
    FROM parsed
), clean AS (
    SELECT * FROM typed WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id, osm_id ORDER BY pick_order) AS rn FROM clean
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY pick_order) AS r FROM firsts WHERE rn = 1
)
SELECT trip_id, CAST(r - 1 AS INTEGER) AS stop_index, pick_id, osm_id, name, lon AS longitude, lat AS latitude
FROM ordered
WHERE r <= 8
