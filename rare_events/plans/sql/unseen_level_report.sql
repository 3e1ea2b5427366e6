WITH entries AS (SELECT * FROM ({{collision_entries}}) WHERE level IS NOT NULL)
SELECT variable, level, count(*) AS n_rows, sum(target_fatal)::BIGINT AS n_fatal,
       count(*) / (SELECT count(DISTINCT collision_index) FROM entries WHERE held_out)
           AS held_out_share
FROM entries ANTI JOIN (SELECT feature FROM entries WHERE NOT held_out) USING (feature)
GROUP BY variable, level
