WITH RECURSIVE reach (owner, owned) AS (
    SELECT owner, owned FROM ownership
    UNION
    SELECT reach.owner, ownership.owned FROM reach JOIN ownership ON ownership.owner = reach.owned
)
SELECT down.owner AS cnpj, min(down.owned) AS ring_id, count(*) AS ring_size
FROM reach down
JOIN reach up ON up.owner = down.owned AND up.owned = down.owner
GROUP BY down.owner
