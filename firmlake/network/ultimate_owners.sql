WITH RECURSIVE chains (cnpj, top_owner, depth) USING KEY (cnpj, top_owner) AS (
    SELECT owned, owner, 1 FROM ownership WHERE owner NOT IN (SELECT owned FROM ownership)
    UNION ALL
    SELECT DISTINCT owned, chains.top_owner, chains.depth + 1
    FROM chains
    JOIN ownership ON owner = chains.cnpj
    ANTI JOIN recurring.chains seen ON seen.cnpj = owned AND seen.top_owner = chains.top_owner
)
SELECT cnpj, top_owner, depth FROM chains
