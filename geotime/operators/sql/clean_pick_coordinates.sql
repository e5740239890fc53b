-- Picks whose trimmed decimal coordinates parse, are finite and lie on the globe.
WITH parsed AS (
    SELECT pick_id, trip_id, pick_order, osm_id, name, type,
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
)
SELECT pick_id, trip_id, pick_order, osm_id, name, type, lon AS longitude, lat AS latitude
FROM typed
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
