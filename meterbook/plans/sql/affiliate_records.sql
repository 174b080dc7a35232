WITH inv AS (SELECT inviter_id, id AS invitee_id, trim(email) AS e, created_at AS joined_at FROM app_users WHERE inviter_id IS NOT NULL),
     reb AS (SELECT user_id, source_user_id, sum(amount) AS rebate FROM affiliate_ledger WHERE action = 'accrue' GROUP BY 1, 2)
SELECT i.inviter_id, i.invitee_id,
       CASE WHEN strpos(i.e, '@') > 0
            THEN left(left(i.e, length(i.e) - strpos(reverse(i.e), '@')), 1) || '***' || right(i.e, strpos(reverse(i.e), '@'))
            ELSE left(i.e, 1) || '***' END AS masked_email,
       i.joined_at, coalesce(r.rebate, 0) AS rebate
FROM inv i LEFT JOIN reb r ON r.user_id = i.inviter_id AND r.source_user_id = i.invitee_id
