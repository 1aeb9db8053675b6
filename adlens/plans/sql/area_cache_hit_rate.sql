-- Rows per in-box cell and whether the cache answers the cell.
WITH pts AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(long, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*') AND isfinite(TRY_CAST(regexp_extract(long, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(long, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE) END, 0.0) AS lon_deg, coalesce(CASE WHEN regexp_full_match(lat, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*') AND isfinite(TRY_CAST(regexp_extract(lat, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(lat, '[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\v\f\r]*', 1) AS DOUBLE) END, 0.0) AS lat_deg FROM adlog
), cells AS (
  SELECT *,
    CASE WHEN lon_deg BETWEEN -180 AND 180 AND lat_deg BETWEEN -90 AND 90 THEN
      list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz',
        CAST((list_sum([(((gx >> k) & 1) << (2 * k + 1)) | (((gy >> k) & 1) << (2 * k)) for k in range(20)]) >> (35 - 5 * j)) & 31 AS INTEGER) + 1, 1)
        for j in range(8)], 'string_agg', '')
    END AS cell,
    lon_deg BETWEEN 73 AND 135 AND lat_deg BETWEEN 3 AND 54 AS in_box
  FROM (SELECT *,
      least(CAST(floor((lon_deg + 180.0) / 360.0 * 1048576.0) AS BIGINT), 1048575) AS gx,
      least(CAST(floor((lat_deg + 90.0) / 180.0 * 1048576.0) AS BIGINT), 1048575) AS gy
    FROM pts)
), per_cell AS (
  SELECT cell AS geohash, CAST(count(*) AS BIGINT) AS n_rows FROM cells WHERE in_box GROUP BY cell
)
SELECT geohash, n_rows, geohash IN (SELECT geohash FROM area_cache WHERE areas IS NOT NULL) AS answered
FROM per_cell
