WITH RECURSIVE walk (id, reached, visited) AS (
    SELECT id, reship_of_id, [id] FROM src_orders WHERE reship_of_id IS NOT NULL
    UNION ALL
    SELECT walk.id, next.reship_of_id, list_append(visited, reached)
    FROM walk JOIN src_orders AS next ON next.id = reached
    WHERE next.reship_of_id IS NOT NULL AND NOT list_contains(visited, reached)
)
SELECT
    walk.id,
    CASE
        WHEN list_contains(visited, reached) THEN 'cycle'
        WHEN found.id IS NULL THEN 'broken'
        ELSE 'root'
    END AS outcome,
    CASE WHEN outcome <> 'cycle' THEN reached END AS root_id,
    CASE WHEN outcome <> 'cycle' THEN len(visited)::INTEGER END AS depth
FROM walk LEFT JOIN src_orders AS found ON found.id = reached
QUALIFY row_number() OVER (PARTITION BY walk.id ORDER BY len(visited) DESC) = 1
