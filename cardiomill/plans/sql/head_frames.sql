-- with: frames
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY t) - 1)::INT AS pos, t, pixels
FROM frames JOIN videos USING (name) WHERE octet_length(pixels) = h * w QUALIFY pos < 5
