WITH RECURSIVE
split AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT node, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT node,
           string_agg(word, ' ') OVER (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(total - 3, 1)),
sizes AS MATERIALIZED (SELECT node, doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (node) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT pairs.node, other
    FROM (SELECT a.node, b.node AS other, count(*) AS common
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.node <> b.node GROUP BY ALL) pairs
    JOIN sizes own ON own.node = pairs.node
    JOIN sizes theirs ON theirs.node = other
    WHERE 100 * common >= 85 * (own.size + theirs.size - common)),
reached AS (SELECT node, doc_id FROM sizes UNION SELECT other, doc_id FROM reached JOIN links USING (node))
SELECT doc_id,
       size AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.node = sizes.node) AS component_id,
       (SELECT count(*) FROM links WHERE links.node = sizes.node) AS n_links
FROM sizes
