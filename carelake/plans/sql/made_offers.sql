-- One row per offer made to an account.
SELECT account_id, unnest(offers, recursive := true) FROM dim_account
