-- Calls, errors, tokens and cost per day and task; every request counts.
SELECT CAST(requested_at AS DATE) AS day, task, count(*) AS calls,
       count(*) FILTER (WHERE outcome = 'error') AS errors,
       CAST(sum(prompt_tokens) AS BIGINT) AS prompt_tokens,
       CAST(sum(coalesce(completion_tokens, 0)) AS BIGINT) AS completion_tokens,
       (sum(prompt_tokens) + sum(coalesce(completion_tokens, 0))) / 1000 * 0.002 AS cost_usd
FROM model_calls GROUP BY ALL
