WITH usable AS (
    SELECT DISTINCT * FROM saved_masks WHERE octet_length(mask) = h * w
    QUALIFY count(DISTINCT (h, w)) OVER (PARTITION BY name) = 1
), set_pixels AS (
    SELECT name, place, place - row_number() OVER (PARTITION BY name ORDER BY place) AS island
    FROM (SELECT name, t::BIGINT * h * w + unnest(range(h * w)) AS place,
                 unnest(regexp_extract_all(hex(mask), '..')) AS byte FROM usable)
    WHERE byte <> '00'
)
SELECT name || '_' || (row_number() OVER (PARTITION BY name ORDER BY island) - 1) AS id,
       format('[{}, {}]', min(place), count(*)) AS value
FROM set_pixels GROUP BY name, island
