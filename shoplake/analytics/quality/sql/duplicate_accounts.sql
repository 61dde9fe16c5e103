WITH accounts AS (
    SELECT DISTINCT ON (user_id) user_id, lower(trim(email, ' ')) AS address, signup_date
    FROM shop_users
    ORDER BY updated_at DESC NULLS LAST, arrived_at DESC
)
SELECT user_id, address AS email,
       first_value(user_id) OVER (PARTITION BY address ORDER BY signup_date NULLS LAST, user_id) AS first_user_id,
       count(*) OVER (PARTITION BY address) AS accounts,
       user_id <> first_user_id AS is_duplicate
FROM accounts
WHERE address <> ''
