WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 2 * source_size AS cap,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source),
-- The words per unit of weight, were exactly the sources that fill up sooner at their cap.
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - sum(cap) OVER sooner + cap)
           / (sum(weight) OVER () - sum(weight) OVER sooner + weight) AS level
    FROM sources WINDOW sooner AS (ORDER BY cap / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(cap, weight * (SELECT max(level) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
