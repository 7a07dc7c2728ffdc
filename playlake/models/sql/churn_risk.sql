SELECT user_id, NOT bool_or(strftime(epoch_ms(ts), '%Y-%m') = '2019-01') AS churned
FROM listen_log
WHERE ts IS NOT NULL AND user_id <> ''
GROUP BY user_id
HAVING bool_or(strftime(epoch_ms(ts), '%Y-%m') = '2018-12')
