-- with: frames
SELECT name, pos, t, if(dataset = 'amateur', 'amateur', 'expert') AS annotator, pixels, label, box
FROM (SELECT *, unnest(labelled) AS t, unnest(range(len(labelled)))::INT AS pos FROM videos WHERE split = 'train')
JOIN frames USING (name, t)
