-- Each locked file with the state of its latest lock.
SELECT lock_name[:-6] AS file_key,
    count(*) AS claims,
    min(claimed_at) AS first_claimed_at,
    max(claimed_at) AS last_claimed_at,
    first(claim_dir ORDER BY claimed_at DESC, claim_dir) AS claim_dir,
    first(coalesce(held, false) ORDER BY claimed_at DESC, claim_dir) AS held
FROM file_claims
WHERE ends_with(lock_name, '.lock')
GROUP BY lock_name
