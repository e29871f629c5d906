-- with: frames
SELECT name, t, copies, split, h, w,
       CASE WHEN h IS NULL THEN 'no_video' WHEN pixels IS NULL THEN 'no_pixels'
            WHEN octet_length(pixels) <> h * w THEN 'bad_size' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok'
            THEN list_sum([('0x' || byte)::INT FOR byte IN regexp_extract_all(hex(pixels), '..')])::BIGINT
       END AS pixel_sum,
       CASE WHEN status <> 'ok' THEN NULL WHEN label IS NULL THEN 'none'
            WHEN octet_length(label) <> h * w THEN 'bad_size' ELSE 'ok' END AS label_status,
       CASE WHEN label_status = 'ok'
            THEN len([byte FOR byte IN regexp_extract_all(hex(label), '..') IF byte <> '00'])::INT
       END AS label_pixels
FROM frames LEFT JOIN videos USING (name)
