WITH days AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM listen_log
),
daily AS (
    SELECT file_date, count(*) AS n, count(*) FILTER (file_date > epoch_ms(ts)::DATE) AS late,
           count(*) FILTER (ts IS NULL) AS undated,
           max(file_date - epoch_ms(ts)::DATE)::INT AS max_delay_days
    FROM listen_log
    GROUP BY ALL
),
events AS (SELECT * EXCLUDE (file_date), min(file_date) AS file_date FROM listen_log GROUP BY ALL),
firsts AS (SELECT file_date, count(*) AS originals FROM events GROUP BY ALL)
SELECT file_date, coalesce(n, 0) AS row_count, row_count - coalesce(originals, 0) AS repeated_rows,
       coalesce(late, 0) AS late_rows, coalesce(undated, 0) AS undated_rows, max_delay_days
FROM days LEFT JOIN daily USING (file_date) LEFT JOIN firsts USING (file_date)
