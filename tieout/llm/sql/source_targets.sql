-- Sources fill up in the order of size per weight. Supposing that just those before some source are
-- full gives a lower bound on the words per unit of weight, and the greatest such bound is exact.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight
    FROM sized
    GROUP BY source
), bounds AS (
    SELECT
        (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER earlier, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS bound
    FROM sources
    WINDOW earlier AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    doc_id,
    size,
    source_size,
    least(3 * source_size, weight * (SELECT max(bound) FROM bounds))::DOUBLE AS target
FROM sized
JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
